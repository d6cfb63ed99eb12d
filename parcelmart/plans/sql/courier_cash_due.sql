-- Revenue in units of 1e-10 roubles, as in order_financials, rounded once per courier and day.
WITH line AS (
    SELECT order_id, SUM(CAST(ROUND(item_price * 100) AS HUGEINT) * item_quantity
                         * (10000 - CAST(ROUND(COALESCE(item_discount, 0) * 100) AS HUGEINT))) AS t6
    FROM wh_order_lines WHERE item_replaced_id IS NULL GROUP BY order_id
), courier AS (
    SELECT order_id, driver_id FROM wh_delivery_history WHERE is_final_driver
    QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY assigned_at DESC NULLS LAST, driver_id DESC NULLS LAST) = 1
), o AS (
    SELECT c.driver_id, CAST(o.delivered_at AS DATE) AS delivery_date, o.paid_at,
           CASE WHEN o.paid_at IS NULL THEN 0 ELSE
               COALESCE(l.t6, 0) * (10000 - CAST(ROUND(COALESCE(o.order_discount, 0) * 100) AS HUGEINT))
               + CAST(ROUND(COALESCE(o.delivery_cost, 0) * 100) AS HUGEINT) * 100000000 END AS r10
    FROM wh_orders o LEFT JOIN line l USING (order_id) LEFT JOIN courier c USING (order_id)
    WHERE o.delivered_at IS NOT NULL AND NOT CONTAINS(LOWER(COALESCE(o.payment_type, '')), 'сразу')
)
SELECT driver_id, delivery_date, COUNT(*) AS orders, COUNT(*) - COUNT(paid_at) AS unpaid_orders,
       CAST(SIGN(SUM(r10)) * ((ABS(SUM(r10)) + 50000000) // 100000000) AS DECIMAL(18,0)) * 0.01 AS cash_due
FROM o GROUP BY driver_id, delivery_date
