-- Delivery speed per store and creation day.
WITH d AS (SELECT CAST(created_at AS DATE) AS order_date, store_id,
                  epoch_us(delivered_at - created_at) / 60000000.0 AS m
           FROM wh_orders WHERE delivered_at IS NOT NULL AND delivered_at >= created_at)
SELECT order_date, store_id, COUNT(*) AS delivered_orders, AVG(m) AS avg_minutes, MAX(m) AS max_minutes,
       AVG(CASE WHEN m <= 60 THEN 1.0 ELSE 0.0 END) AS within_hour_share
FROM d GROUP BY 1, 2
