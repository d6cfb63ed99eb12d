-- Daily product mart; seller flags from ROW_NUMBER windows (monthly: by single item-day rows).
WITH l AS (
    SELECT l.order_id, l.item_id, l.item_quantity, l.item_canceled_quantity,
           CAST(ROUND(l.item_price * 100) AS HUGEINT) * l.item_quantity
             * (10000 - CAST(ROUND(COALESCE(l.item_discount, 0) * 100) AS HUGEINT)) AS t6,
           CAST(o.created_at AS DATE) AS sale_date, o.store_id
    FROM wh_order_lines l JOIN wh_orders o ON o.order_id = l.order_id
    WHERE l.item_replaced_id IS NULL
), g AS (
    SELECT sale_date, store_id, item_id, SUM(item_quantity) AS q, SUM(item_canceled_quantity) AS c,
           COUNT(DISTINCT order_id) AS ow,
           COUNT(DISTINCT CASE WHEN item_canceled_quantity > 0 THEN order_id END) AS owc,
           SUM(t6) AS t6
    FROM l GROUP BY sale_date, store_id, item_id
), j AS (
    SELECT g.*, p.item_title, p.item_category AS category, s.city
    FROM g JOIN wh_products p ON p.item_id = g.item_id JOIN {{store_cities}} s ON s.store_id = g.store_id
), r AS (
    SELECT j.*,
           ROW_NUMBER() OVER (PARTITION BY sale_date, store_id ORDER BY q DESC NULLS LAST, item_id) AS rd,
           COUNT(*) OVER (PARTITION BY sale_date, store_id) AS nd,
           ROW_NUMBER() OVER (PARTITION BY year(sale_date), month(sale_date), store_id
                              ORDER BY q DESC NULLS LAST, item_id, sale_date) AS rm,
           COUNT(*) OVER (PARTITION BY year(sale_date), month(sale_date), store_id) AS nm
    FROM j
)
SELECT CAST(year(sale_date) AS INTEGER) AS sale_year, CAST(month(sale_date) AS INTEGER) AS sale_month,
       sale_date, city, store_id, item_id, item_title, category,
       q AS total_ordered_quantity, c AS total_canceled_quantity,
       ow AS orders_with_item, owc AS orders_with_canceled_items,
       CAST(SIGN(t6) * ((ABS(t6) + 5000) // 10000) AS DECIMAL(18,0)) * 0.01 AS item_turnover,
       CASE WHEN q > 0 THEN CAST(SIGN(c) * ((2 * ABS(c) * 10000 + q) // (2 * q)) AS DECIMAL(18,0)) * 0.0001
            ELSE 0 END AS cancel_rate,
       CASE WHEN rd = 1 THEN 1 ELSE 0 END AS is_daily_top_product,
       CASE WHEN rd = nd THEN 1 ELSE 0 END AS is_daily_worst_product,
       CASE WHEN rm = 1 THEN 1 ELSE 0 END AS is_monthly_top_product,
       CASE WHEN rm = nm THEN 1 ELSE 0 END AS is_monthly_worst_product,
       TIMESTAMP '2025-03-02 00:00:00' AS created_at
FROM r
