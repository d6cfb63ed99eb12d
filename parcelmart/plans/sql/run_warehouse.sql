-- Rows written by the daily run: staging, the seven normalized tables and both daily marts
-- (the marts are built over the merged orders, stores and items and the rebuilt lines).
WITH o AS (SELECT * FROM {{upsert_order_status}}),
     l AS (SELECT * FROM {{extract_order_items}}),
     s AS (SELECT * FROM {{upsert_stores}}),
     i AS (SELECT item_id FROM wh_products UNION SELECT item_id FROM {{extract_items}})
SELECT 'staging' AS table_name, (SELECT COUNT(*) FROM deliveries_raw) AS row_count
UNION ALL SELECT table_name, row_count FROM {{normalize_warehouse}}
UNION ALL SELECT 'orders_daily', (SELECT COUNT(*) FROM (SELECT DISTINCT CAST(created_at AS DATE), store_id FROM o))
UNION ALL SELECT 'product_sales_daily', (SELECT COUNT(*) FROM (
    SELECT DISTINCT CAST(o.created_at AS DATE), o.store_id, l.item_id
    FROM l JOIN o ON o.order_id = l.order_id JOIN i ON i.item_id = l.item_id JOIN s ON s.store_id = o.store_id
    WHERE l.item_replaced_id IS NULL))
