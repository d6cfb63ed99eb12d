-- Each raw payment spelling, its canonical type, rows and distinct orders.
SELECT payment_type,
       CASE WHEN strpos(lower(payment_type), 'сразу') > 0 THEN 'Сразу' ELSE 'постоплата курьеру' END AS canonical_type,
       COUNT(*) AS rows, COUNT(DISTINCT order_id) AS orders
FROM deliveries_raw GROUP BY payment_type
