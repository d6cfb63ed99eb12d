-- Row counts of the seven tables after merging the extract into the warehouse.
SELECT 'users' AS table_name, (SELECT COUNT(*) FROM (SELECT user_id FROM wh_users UNION SELECT user_id FROM {{extract_users}})) AS row_count
UNION ALL SELECT 'stores', (SELECT COUNT(*) FROM (SELECT store_id FROM wh_stores UNION SELECT store_id FROM {{extract_stores}}))
UNION ALL SELECT 'items', (SELECT COUNT(*) FROM (SELECT item_id FROM wh_products UNION SELECT item_id FROM {{extract_items}}))
UNION ALL SELECT 'drivers', (SELECT COUNT(*) FROM (SELECT driver_id FROM wh_couriers UNION SELECT driver_id FROM {{extract_drivers}}))
UNION ALL SELECT 'orders', (SELECT COUNT(*) FROM (SELECT order_id FROM wh_orders UNION SELECT order_id FROM {{extract_orders}}))
UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM {{extract_order_items}})
UNION ALL SELECT 'delivery_history', (SELECT COUNT(*) FROM {{extract_delivery_history}})
