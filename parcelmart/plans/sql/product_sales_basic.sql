-- Every extract line joined to every variant of its order and its item; undiscounted sums.
WITH o AS (SELECT * FROM {{split_distinct_orders}}),
     i AS (SELECT DISTINCT item_id, item_title, item_category FROM deliveries_raw)
SELECT CAST(o.created_at AS DATE) AS report_date, split_part(o.address_text, ',', 1) AS city, o.store_id,
       i.item_category, l.item_id,
       SUM(l.item_quantity * l.item_price) AS turnover,
       SUM(l.item_quantity) AS ordered_units,
       SUM(l.item_canceled_quantity) AS canceled_units,
       COUNT(DISTINCT l.order_id) AS orders_with_item
FROM deliveries_raw l JOIN o ON o.order_id = l.order_id JOIN i ON i.item_id = l.item_id
GROUP BY 1, 2, 3, 4, 5
