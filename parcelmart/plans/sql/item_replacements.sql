-- Replacement pairs over lines whose order exists.
SELECT l.item_id, l.item_replaced_id, COUNT(*) AS lines, COUNT(DISTINCT l.order_id) AS orders,
       SUM(l.item_quantity) AS units, COUNT(DISTINCT o.store_id) AS stores
FROM wh_order_lines l JOIN wh_orders o ON o.order_id = l.order_id
WHERE l.item_replaced_id IS NOT NULL
GROUP BY 1, 2
