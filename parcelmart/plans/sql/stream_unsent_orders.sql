-- The earliest time of each step over both extracts, held against 40 minutes after payment.
WITH o AS (
    SELECT order_id, MIN(store_id) AS store_id, MIN(paid_at) AS paid_at, MIN(delivery_started_at) AS sent, MIN(canceled_at) AS canceled
    FROM (SELECT * FROM deliveries_raw UNION ALL SELECT * FROM delivery_updates) WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id, store_id, paid_at, paid_at + INTERVAL 40 MINUTE AS alert_at FROM o
WHERE paid_at + INTERVAL 40 MINUTE <= TIMESTAMP '2025-03-02 00:00:00'
  AND (sent IS NULL OR sent > paid_at + INTERVAL 40 MINUTE) AND (canceled IS NULL OR canceled > paid_at + INTERVAL 40 MINUTE)
