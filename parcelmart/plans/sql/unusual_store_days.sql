-- Every store-day from the store's first, with the 28 rows before it.
WITH mart AS (SELECT * FROM {{orders_daily}} WHERE order_date IS NOT NULL),
days AS (
    SELECT s.store_id, CAST(d.day AS DATE) AS order_date
    FROM (SELECT store_id, MIN(order_date) AS first, (SELECT MAX(order_date) FROM mart) AS last FROM mart GROUP BY store_id) s,
         LATERAL (SELECT UNNEST(generate_series(s.first, s.last, INTERVAL 1 DAY)) AS day) d
), filled AS (
    SELECT d.*, COALESCE(m.total_orders, 0) AS total_orders, COALESCE(m.revenue, 0) AS revenue
    FROM days d LEFT JOIN mart m ON m.order_date = d.order_date AND m.store_id IS NOT DISTINCT FROM d.store_id
), long AS (
    SELECT store_id, order_date, 'total_orders' AS measure, CAST(total_orders AS DECIMAL(15,2)) AS value FROM filled
    UNION ALL SELECT store_id, order_date, 'revenue', CAST(revenue AS DECIMAL(15,2)) FROM filled
), judged AS (
    SELECT *, AVG(CAST(value AS DOUBLE)) OVER w AS expected, STDDEV_POP(CAST(value AS DOUBLE)) OVER w AS spread, COUNT(*) OVER w AS n
    FROM long WINDOW w AS (PARTITION BY store_id, measure ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT store_id, order_date, measure, value, expected FROM judged
WHERE n = 28 AND ABS(value - expected) > 3 * spread + 0.001
