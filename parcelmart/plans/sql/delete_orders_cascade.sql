-- Rows before, deleted and after when orders canceled before delivery are removed with their lines and history.
WITH r AS (SELECT order_id FROM wh_orders WHERE canceled_at IS NOT NULL AND delivered_at IS NULL)
SELECT 'orders' AS table_name, COUNT(*) AS rows_before,
       COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM r)) AS rows_deleted,
       COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM r)) AS rows_after FROM wh_orders
UNION ALL SELECT 'order_items', COUNT(*), COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM r)),
       COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM r)) FROM wh_order_lines
UNION ALL SELECT 'delivery_history', COUNT(*), COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM r)),
       COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM r)) FROM wh_delivery_history
