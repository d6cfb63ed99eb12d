-- Trailing 30 days before 2025-01-01: distinct order counts by day, delivery city and store.
SELECT CAST(created_at AS DATE) AS report_date, split_part(address_text, ',', 1) AS city, store_id,
       COUNT(DISTINCT order_id) AS orders_created,
       COUNT(DISTINCT CASE WHEN delivered_at IS NOT NULL THEN order_id END) AS orders_delivered,
       COUNT(DISTINCT CASE WHEN canceled_at IS NOT NULL THEN order_id END) AS orders_canceled,
       COUNT(DISTINCT user_id) AS unique_customers
FROM wh_orders WHERE created_at >= TIMESTAMP '2024-12-02 00:00:00'
GROUP BY 1, 2, 3
