-- One-row profile of the daily product mart.
SELECT COUNT(*) AS row_count, MIN(sale_date) AS min_date, MAX(sale_date) AS max_date,
       COUNT(DISTINCT item_id) AS items, COUNT(DISTINCT category) AS categories,
       SUM(total_ordered_quantity) AS total_units, SUM(item_turnover) AS total_turnover
FROM {{product_sales_daily}}
