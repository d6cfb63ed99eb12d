-- Per customer: orders, paid orders, first and last order, stores and revenue (sum of exact order revenue).
WITH line AS (
    SELECT order_id, SUM(CAST(ROUND(item_price * 100) AS HUGEINT) * item_quantity
                         * (10000 - CAST(ROUND(COALESCE(item_discount, 0) * 100) AS HUGEINT))) AS t6
    FROM wh_order_lines WHERE item_replaced_id IS NULL GROUP BY order_id
), o AS (
    SELECT o.*, CASE WHEN o.paid_at IS NOT NULL THEN
               COALESCE(l.t6, 0) * (10000 - CAST(ROUND(COALESCE(o.order_discount, 0) * 100) AS HUGEINT))
               + CAST(ROUND(COALESCE(o.delivery_cost, 0) * 100) AS HUGEINT) * 100000000 ELSE 0 END AS r10
    FROM wh_orders o LEFT JOIN line l ON l.order_id = o.order_id
)
SELECT user_id, COUNT(*) AS orders, COUNT(*) FILTER (WHERE paid_at IS NOT NULL) AS paid_orders,
       MIN(created_at) AS first_order_at, MAX(created_at) AS last_order_at, COUNT(DISTINCT store_id) AS stores,
       CAST(SIGN(SUM(r10)) * ((ABS(SUM(r10)) + 50000000) // 100000000) AS DECIMAL(18,0)) * 0.01 AS revenue
FROM o GROUP BY user_id
