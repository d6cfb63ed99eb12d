-- The daily product mart numbered in reading order.
SELECT ROW_NUMBER() OVER (ORDER BY sale_date NULLS FIRST, store_id, total_ordered_quantity DESC, item_id) AS position, *
FROM {{product_sales_daily}}
