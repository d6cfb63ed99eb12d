-- Row count and date range of each daily mart.
SELECT 'orders_daily' AS mart_name, COUNT(*) AS row_count, MIN(order_date) AS min_date, MAX(order_date) AS max_date
FROM {{orders_daily}}
UNION ALL
SELECT 'product_sales_daily', COUNT(*), MIN(sale_date), MAX(sale_date) FROM {{product_sales_daily}}
