-- Monthly item view over the daily product mart: sums, mean daily cancel rate (half-up), greatest flags.
SELECT sale_year, sale_month, city, store_id, item_id, item_title, category,
       SUM(total_ordered_quantity) AS total_ordered_quantity,
       SUM(total_canceled_quantity) AS total_canceled_quantity,
       SUM(orders_with_item) AS orders_with_item,
       SUM(orders_with_canceled_items) AS orders_with_canceled_items,
       SUM(item_turnover) AS item_turnover,
       CAST(SIGN(SUM(cancel_rate)) * ((2 * ABS(SUM(CAST(cancel_rate * 10000 AS HUGEINT))) + COUNT(cancel_rate)) // (2 * COUNT(cancel_rate))) AS DECIMAL(18,0)) * 0.0001 AS avg_cancel_rate,
       MAX(is_monthly_top_product) AS is_monthly_top_product,
       MAX(is_monthly_worst_product) AS is_monthly_worst_product
FROM {{product_sales_daily}}
GROUP BY sale_year, sale_month, city, store_id, item_id, item_title, category
