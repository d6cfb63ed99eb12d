-- Row count of each warehouse table.
SELECT 'wh_users' AS table_name, COUNT(*) AS row_count FROM wh_users
UNION ALL SELECT 'wh_stores', COUNT(*) FROM wh_stores
UNION ALL SELECT 'wh_products', COUNT(*) FROM wh_products
UNION ALL SELECT 'wh_couriers', COUNT(*) FROM wh_couriers
UNION ALL SELECT 'wh_orders', COUNT(*) FROM wh_orders
UNION ALL SELECT 'wh_order_lines', COUNT(*) FROM wh_order_lines
UNION ALL SELECT 'wh_delivery_history', COUNT(*) FROM wh_delivery_history
