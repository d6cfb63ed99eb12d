-- Rebuilt lines numbered 1..n in (order_id, item_id) order.
SELECT ROW_NUMBER() OVER (ORDER BY order_id, item_id) AS order_item_id, *
FROM {{extract_order_items}}
