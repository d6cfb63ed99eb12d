-- The first ten daily top rows by date, then units descending, then store.
SELECT sale_date, store_id, item_id, item_title, category, total_ordered_quantity, item_turnover, is_daily_top_product
FROM {{product_sales_daily}} WHERE is_daily_top_product = 1
ORDER BY sale_date, total_ordered_quantity DESC, store_id, item_id LIMIT 10
