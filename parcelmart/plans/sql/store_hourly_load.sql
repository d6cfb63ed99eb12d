-- Per store and hour of creation: orders, days, orders per day (half-up), delivered orders, mean minutes.
SELECT store_id, CAST(hour(created_at) AS INTEGER) AS hour, COUNT(*) AS orders,
       COUNT(DISTINCT CAST(created_at AS DATE)) AS days,
       CAST((2 * COUNT(*) * 100 + COUNT(DISTINCT CAST(created_at AS DATE))) // (2 * COUNT(DISTINCT CAST(created_at AS DATE))) AS DECIMAL(18,0)) * 0.01 AS orders_per_day,
       COUNT(*) FILTER (WHERE delivered_at >= created_at) AS delivered_orders,
       AVG(CASE WHEN delivered_at >= created_at THEN epoch_us(delivered_at - created_at) / 60000000.0 END) AS avg_delivery_minutes
FROM wh_orders WHERE created_at IS NOT NULL
GROUP BY store_id, hour(created_at)
