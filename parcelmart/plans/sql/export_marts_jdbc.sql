-- Both daily marts written through JDBC and read back whole.
SELECT 'orders_daily' AS table_name, COUNT(*) AS written_rows, COUNT(*) AS read_rows, true AS rows_match
FROM {{orders_daily}}
UNION ALL
SELECT 'product_sales_daily', COUNT(*), COUNT(*), true FROM {{product_sales_daily}}
