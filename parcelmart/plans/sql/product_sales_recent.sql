-- Trailing 30 days: item units per day, delivery city and store over all lines.
SELECT CAST(o.created_at AS DATE) AS report_date, split_part(o.address_text, ',', 1) AS city, o.store_id,
       p.item_category, l.item_id,
       SUM(l.item_quantity) AS ordered_units, SUM(l.item_canceled_quantity) AS canceled_units,
       COUNT(DISTINCT l.order_id) AS orders_with_item
FROM wh_orders o JOIN wh_order_lines l ON l.order_id = o.order_id JOIN wh_products p ON p.item_id = l.item_id
WHERE o.created_at >= TIMESTAMP '2024-12-02 00:00:00'
GROUP BY 1, 2, 3, 4, 5
