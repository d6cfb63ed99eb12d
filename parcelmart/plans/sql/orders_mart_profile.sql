-- One-row profile of the daily order mart.
SELECT COUNT(*) AS row_count, MIN(order_date) AS min_date, MAX(order_date) AS max_date,
       COUNT(DISTINCT store_id) AS stores, COUNT(DISTINCT city) AS cities,
       SUM(total_orders) AS total_orders, SUM(revenue) AS total_revenue
FROM {{orders_daily}}
