-- Daily counts of distinct order rows by delivery-address city (text before the first comma) and store.
SELECT CAST(created_at AS DATE) AS report_date, split_part(address_text, ',', 1) AS city, store_id,
       COUNT(*) AS orders_created,
       COUNT(*) FILTER (WHERE delivered_at IS NOT NULL) AS orders_delivered,
       COUNT(*) FILTER (WHERE canceled_at IS NOT NULL) AS orders_canceled,
       COUNT(DISTINCT user_id) AS unique_customers
FROM {{split_distinct_orders}}
GROUP BY 1, 2, 3
