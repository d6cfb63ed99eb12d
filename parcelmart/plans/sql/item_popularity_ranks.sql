-- Dense ranks of each item's units per store and city for its day, Monday week and month.
WITH p AS (SELECT sale_date, city, store_id, item_id, total_ordered_quantity,
                  date_trunc('week', sale_date) AS wk, date_trunc('month', sale_date) AS mo
           FROM {{product_sales_daily}}),
t AS (SELECT p.*,
             SUM(total_ordered_quantity) OVER (PARTITION BY wk, city, store_id, item_id) AS wt,
             SUM(total_ordered_quantity) OVER (PARTITION BY mo, city, store_id, item_id) AS mt
      FROM p)
SELECT sale_date, city, store_id, item_id, total_ordered_quantity,
       DENSE_RANK() OVER (PARTITION BY sale_date, city, store_id ORDER BY total_ordered_quantity DESC NULLS LAST) AS popularity_rank_daily,
       DENSE_RANK() OVER (PARTITION BY wk, city, store_id ORDER BY wt DESC NULLS LAST) AS popularity_rank_weekly,
       DENSE_RANK() OVER (PARTITION BY mo, city, store_id ORDER BY mt DESC NULLS LAST) AS popularity_rank_monthly
FROM t
