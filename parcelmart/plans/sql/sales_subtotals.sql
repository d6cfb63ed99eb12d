-- The same lines counted once for each level.
WITH lines AS (
    SELECT YEAR(o.created_at) AS sale_year, MONTH(o.created_at) AS sale_month,
           CASE WHEN CONTAINS(s.store_address, 'Москва') THEN 'Москва' WHEN CONTAINS(s.store_address, 'Санкт-Петербург') THEN 'Санкт-Петербург'
                WHEN CONTAINS(s.store_address, 'Казань') THEN 'Казань' ELSE 'Неизвестно' END AS city,
           o.store_id, p.item_category AS category, l.order_id, l.item_quantity AS q, l.item_canceled_quantity AS c,
           CAST(ROUND(l.item_price * 100) AS HUGEINT) * l.item_quantity * (10000 - CAST(ROUND(COALESCE(l.item_discount, 0) * 100) AS HUGEINT)) AS t6
    FROM wh_order_lines l JOIN wh_orders o USING (order_id) JOIN wh_products p USING (item_id) JOIN wh_stores s ON s.store_id = o.store_id
    WHERE l.item_replaced_id IS NULL
), levels AS (
    SELECT 'category' AS level, * FROM lines
    UNION ALL SELECT 'store', * REPLACE (NULL AS category) FROM lines
    UNION ALL SELECT 'city', * REPLACE (NULL AS category, NULL AS store_id) FROM lines
    UNION ALL SELECT 'total', * REPLACE (NULL AS category, NULL AS store_id, NULL AS city) FROM lines
)
SELECT sale_year, sale_month, level, city, store_id, category, COALESCE(SUM(q), 0) AS units, COALESCE(SUM(c), 0) AS canceled_units,
       COUNT(DISTINCT order_id) AS orders, CAST(SIGN(SUM(t6)) * ((ABS(SUM(t6)) + 5000) // 10000) AS DECIMAL(18,0)) * 0.01 AS turnover
FROM levels GROUP BY ALL
