-- Couriers linked through shared orders, transitively: smallest courier id and size of each group.
-- (A recursive closure over all pairs; fine as a small-data reference, not a production plan.)
WITH RECURSIVE p AS (
    SELECT DISTINCT order_id, driver_id FROM wh_delivery_history
    WHERE order_id IS NOT NULL AND driver_id IS NOT NULL
), e AS (
    SELECT DISTINCT x.driver_id AS a, y.driver_id AS b FROM p x JOIN p y ON x.order_id = y.order_id
), reach(driver_id, label) AS (
    SELECT DISTINCT driver_id, driver_id FROM p
    UNION
    SELECT e.b, reach.label FROM reach JOIN e ON e.a = reach.driver_id
), g AS (
    SELECT driver_id, MIN(label) AS group_id FROM reach GROUP BY driver_id
)
SELECT driver_id, group_id, COUNT(*) OVER (PARTITION BY group_id) AS group_size FROM g
