-- Items of each store-month ranked by units and by turnover, ties to the smaller item id.
SELECT sale_year, sale_month, city, store_id, item_id, item_title, category, total_ordered_quantity, item_turnover,
       CAST(ROW_NUMBER() OVER (PARTITION BY sale_year, sale_month, city, store_id
                               ORDER BY total_ordered_quantity DESC NULLS LAST, item_id) AS INTEGER) AS rank_by_quantity,
       CAST(ROW_NUMBER() OVER (PARTITION BY sale_year, sale_month, city, store_id
                               ORDER BY item_turnover DESC NULLS LAST, item_id) AS INTEGER) AS rank_by_turnover
FROM {{product_sales_monthly}}
WHERE is_monthly_top_product = 1 OR total_ordered_quantity > 0
