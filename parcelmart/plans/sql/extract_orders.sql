-- One row per order from its latest row; ties by the other output columns, each descending, NULLs last.
WITH c AS (
    SELECT order_id, user_id, store_id, address_text, created_at, paid_at, delivery_started_at,
           delivered_at, canceled_at,
           CASE WHEN strpos(lower(payment_type), 'сразу') > 0 THEN 'Сразу' ELSE 'постоплата курьеру' END AS payment_type,
           COALESCE(order_discount, 0) AS order_discount, order_cancellation_reason,
           COALESCE(delivery_cost, 0) AS delivery_cost
    FROM deliveries_raw
    WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND store_id IS NOT NULL
)
SELECT order_id, user_id, store_id, address_text, created_at, paid_at, delivery_started_at, delivered_at,
       canceled_at, payment_type, CAST(order_discount AS DECIMAL(5,2)) AS order_discount,
       order_cancellation_reason, CAST(delivery_cost AS DECIMAL(10,2)) AS delivery_cost,
       TIMESTAMP '2025-03-02 00:00:00' AS created_at_meta
FROM (SELECT c.*, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY
             created_at DESC NULLS LAST, user_id DESC NULLS LAST, store_id DESC NULLS LAST,
             address_text DESC NULLS LAST, paid_at DESC NULLS LAST, delivery_started_at DESC NULLS LAST,
             delivered_at DESC NULLS LAST, canceled_at DESC NULLS LAST, payment_type DESC NULLS LAST,
             order_discount DESC NULLS LAST, order_cancellation_reason DESC NULLS LAST,
             delivery_cost DESC NULLS LAST) AS rn
      FROM c)
WHERE rn = 1
