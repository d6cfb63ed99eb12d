-- Per-order turnover, revenue and profit, in exact integer units:
-- turnover in 1e-6 roubles, revenue in 1e-10, profit (30% margin) in 1e-11; rounded half away from zero to cents.
WITH line AS (
    SELECT order_id,
           SUM(CAST(ROUND(item_price * 100) AS HUGEINT) * item_quantity
               * (10000 - CAST(ROUND(COALESCE(item_discount, 0) * 100) AS HUGEINT))) AS t6
    FROM wh_order_lines
    WHERE item_replaced_id IS NULL
    GROUP BY order_id
), o AS (
    SELECT o.order_id, o.paid_at IS NOT NULL AS is_paid,
           COALESCE(l.t6, 0) AS t6,
           CASE WHEN o.paid_at IS NOT NULL THEN
               COALESCE(l.t6, 0) * (10000 - CAST(ROUND(COALESCE(o.order_discount, 0) * 100) AS HUGEINT))
               + CAST(ROUND(COALESCE(o.delivery_cost, 0) * 100) AS HUGEINT) * 100000000
           ELSE 0 END AS r10
    FROM wh_orders o LEFT JOIN line l ON l.order_id = o.order_id
)
SELECT order_id, is_paid,
       CAST(SIGN(t6) * ((ABS(t6) + 5000) // 10000) AS DECIMAL(18,0)) * 0.01 AS turnover,
       CAST(SIGN(r10) * ((ABS(r10) + 50000000) // 100000000) AS DECIMAL(18,0)) * 0.01 AS revenue,
       CAST(SIGN(r10) * ((ABS(3 * r10) + 500000000) // 1000000000) AS DECIMAL(18,0)) * 0.01 AS profit
FROM o
