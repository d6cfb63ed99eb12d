-- Objects published for SQL users and the rows a query of each returns.
SELECT 'normalized' AS namespace, 'users' AS object_name, 'table' AS object_type, COUNT(*) AS row_count FROM wh_users
UNION ALL SELECT 'normalized', 'stores', 'table', COUNT(*) FROM wh_stores
UNION ALL SELECT 'normalized', 'items', 'table', COUNT(*) FROM wh_products
UNION ALL SELECT 'normalized', 'drivers', 'table', COUNT(*) FROM wh_couriers
UNION ALL SELECT 'normalized', 'orders', 'table', COUNT(*) FROM wh_orders
UNION ALL SELECT 'normalized', 'order_items', 'table', COUNT(*) FROM wh_order_lines
UNION ALL SELECT 'normalized', 'delivery_history', 'table', COUNT(*) FROM wh_delivery_history
UNION ALL SELECT 'datamart', 'orders_daily', 'table', COUNT(*) FROM {{orders_daily}}
UNION ALL SELECT 'datamart', 'product_sales_daily', 'table', COUNT(*) FROM {{product_sales_daily}}
UNION ALL SELECT 'datamart', 'orders_monthly', 'view', COUNT(*) FROM {{orders_monthly}}
UNION ALL SELECT 'datamart', 'product_sales_monthly', 'view', COUNT(*) FROM {{product_sales_monthly}}
UNION ALL SELECT 'datamart', 'top_products_monthly', 'view', COUNT(*) FROM {{top_products_monthly}}
