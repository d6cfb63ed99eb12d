-- Per courier and day: orders taken and finished, stores, busy minutes; rerun copies counted once.
WITH a AS (
    SELECT order_id, driver_id, assigned_at, MAX(removed_at) AS removed_at, BOOL_OR(COALESCE(is_final_driver, false)) AS fin
    FROM wh_delivery_history WHERE driver_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.driver_id, CAST(a.assigned_at AS DATE) AS work_date,
       COUNT(DISTINCT a.order_id) AS orders_assigned,
       COUNT(DISTINCT CASE WHEN fin THEN a.order_id END) AS orders_finished,
       COUNT(DISTINCT o.store_id) AS stores,
       COALESCE(SUM(epoch_us(a.removed_at - a.assigned_at) / 60000000.0), 0.0) AS busy_minutes
FROM a LEFT JOIN wh_orders o ON o.order_id = a.order_id
GROUP BY 1, 2
