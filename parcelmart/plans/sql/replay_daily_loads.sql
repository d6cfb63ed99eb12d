-- Orders after merging the extract one creation day at a time, oldest first (NULL day last).
WITH d AS (SELECT *, COALESCE(CAST(created_at AS DATE), DATE '9999-12-31') AS day FROM (WITH c AS (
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
FROM (SELECT c.*, ROW_NUMBER() OVER (PARTITION BY order_id, CAST(created_at AS DATE) ORDER BY
             created_at DESC NULLS LAST, user_id DESC NULLS LAST, store_id DESC NULLS LAST,
             address_text DESC NULLS LAST, paid_at DESC NULLS LAST, delivery_started_at DESC NULLS LAST,
             delivered_at DESC NULLS LAST, canceled_at DESC NULLS LAST, payment_type DESC NULLS LAST,
             order_discount DESC NULLS LAST, order_cancellation_reason DESC NULLS LAST,
             delivery_cost DESC NULLS LAST) AS rn
      FROM c)
WHERE rn = 1)),
     f AS (SELECT * FROM (SELECT d.*, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY day) AS k FROM d) WHERE k = 1),
     l AS (SELECT * FROM (SELECT d.*, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY day DESC) AS k FROM d) WHERE k = 1),
     b AS (SELECT f.order_id, f.user_id, f.store_id, f.address_text, f.created_at, l.paid_at, l.delivery_started_at,
                  l.delivered_at, l.canceled_at, f.payment_type, f.order_discount, f.order_cancellation_reason,
                  f.delivery_cost
           FROM f JOIN l ON l.order_id = f.order_id)
SELECT COALESCE(t.order_id, b.order_id) AS order_id,
       CASE WHEN t.order_id IS NOT NULL THEN t.user_id WHEN b.order_id IS NOT NULL THEN b.user_id END AS user_id,
       CASE WHEN t.order_id IS NOT NULL THEN t.store_id WHEN b.order_id IS NOT NULL THEN b.store_id END AS store_id,
       CASE WHEN t.order_id IS NOT NULL THEN t.address_text WHEN b.order_id IS NOT NULL THEN b.address_text END AS address_text,
       CASE WHEN t.order_id IS NOT NULL THEN t.created_at WHEN b.order_id IS NOT NULL THEN b.created_at END AS created_at,
       CASE WHEN b.order_id IS NOT NULL THEN b.paid_at WHEN t.order_id IS NOT NULL THEN t.paid_at END AS paid_at,
       CASE WHEN b.order_id IS NOT NULL THEN b.delivery_started_at WHEN t.order_id IS NOT NULL THEN t.delivery_started_at END AS delivery_started_at,
       CASE WHEN b.order_id IS NOT NULL THEN b.delivered_at WHEN t.order_id IS NOT NULL THEN t.delivered_at END AS delivered_at,
       CASE WHEN b.order_id IS NOT NULL THEN b.canceled_at WHEN t.order_id IS NOT NULL THEN t.canceled_at END AS canceled_at,
       CASE WHEN t.order_id IS NOT NULL THEN t.payment_type WHEN b.order_id IS NOT NULL THEN b.payment_type END AS payment_type,
       CASE WHEN t.order_id IS NOT NULL THEN t.order_discount WHEN b.order_id IS NOT NULL THEN b.order_discount END AS order_discount,
       CASE WHEN t.order_id IS NOT NULL THEN t.order_cancellation_reason WHEN b.order_id IS NOT NULL THEN b.order_cancellation_reason END AS order_cancellation_reason,
       CASE WHEN t.order_id IS NOT NULL THEN t.delivery_cost WHEN b.order_id IS NOT NULL THEN b.delivery_cost END AS delivery_cost,
       CASE WHEN t.order_id IS NOT NULL THEN t.created_at_meta ELSE TIMESTAMP '2025-03-02 00:00:00' END AS created_at_meta
FROM wh_orders t FULL OUTER JOIN b ON b.order_id = t.order_id
