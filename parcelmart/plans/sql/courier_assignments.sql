-- Distinct courier assignment tuples of rows with a courier.
SELECT DISTINCT order_id, driver_id, COALESCE(delivery_started_at, created_at) AS assigned_at,
       delivered_at IS NOT NULL AS is_final_driver
FROM deliveries_raw WHERE driver_id IS NOT NULL
