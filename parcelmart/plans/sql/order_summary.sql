-- One summary row per order with a known user and store.
SELECT o.order_id, u.user_phone, s.store_address, o.created_at, o.payment_type, o.delivery_cost,
       COUNT(DISTINCT l.item_id) AS items_count, SUM(l.item_quantity) AS total_items,
       SUM(l.item_price * l.item_quantity) AS order_total
FROM wh_orders o JOIN wh_users u ON u.user_id = o.user_id JOIN wh_stores s ON s.store_id = o.store_id
LEFT JOIN wh_order_lines l ON l.order_id = o.order_id
GROUP BY o.order_id, u.user_phone, s.store_address, o.created_at, o.payment_type, o.delivery_cost
