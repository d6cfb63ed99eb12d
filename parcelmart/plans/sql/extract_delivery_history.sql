-- Courier history per (order, courier): first take, last release, delivered by any row.
SELECT order_id, driver_id,
       MIN(COALESCE(delivery_started_at, created_at)) AS assigned_at,
       MAX(COALESCE(delivered_at, canceled_at)) AS removed_at,
       BOOL_OR(delivered_at IS NOT NULL) AS is_final_driver
FROM deliveries_raw
WHERE order_id IS NOT NULL AND driver_id IS NOT NULL
GROUP BY order_id, driver_id
