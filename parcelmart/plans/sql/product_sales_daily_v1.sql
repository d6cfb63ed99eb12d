-- Older product mart: all lines, undiscounted turnover, delivery-address city, popularity ranks.
WITH g AS (
    SELECT CAST(o.created_at AS DATE) AS report_date, split_part(o.address_text, ',', 1) AS city, o.store_id,
           p.item_category, l.item_id,
           SUM(l.item_price * l.item_quantity) AS turnover, SUM(l.item_quantity) AS ordered_units,
           SUM(l.item_canceled_quantity) AS canceled_units, COUNT(DISTINCT l.order_id) AS orders_with_item,
           COUNT(DISTINCT CASE WHEN l.item_canceled_quantity > 0 THEN l.order_id END) AS orders_with_canceled_item
    FROM wh_order_lines l JOIN wh_orders o ON o.order_id = l.order_id JOIN wh_products p ON p.item_id = l.item_id
    GROUP BY 1, 2, 3, 4, 5
), t AS (
    SELECT g.*, date_trunc('week', report_date) AS wk, date_trunc('month', report_date) AS mo FROM g
), s AS (
    SELECT t.*,
           SUM(ordered_units) OVER (PARTITION BY report_date, city, store_id, item_id) AS dt,
           SUM(ordered_units) OVER (PARTITION BY wk, city, store_id, item_id) AS wt,
           SUM(ordered_units) OVER (PARTITION BY mo, city, store_id, item_id) AS mt
    FROM t
)
SELECT report_date, city, store_id, item_category, item_id, turnover, ordered_units, canceled_units,
       orders_with_item, orders_with_canceled_item,
       DENSE_RANK() OVER (PARTITION BY report_date, city, store_id ORDER BY dt DESC NULLS LAST) AS popularity_rank_daily,
       DENSE_RANK() OVER (PARTITION BY wk, city, store_id ORDER BY wt DESC NULLS LAST) AS popularity_rank_weekly,
       DENSE_RANK() OVER (PARTITION BY mo, city, store_id ORDER BY mt DESC NULLS LAST) AS popularity_rank_monthly,
       TIMESTAMP '2025-03-02 00:00:00' AS updated_at
FROM s
