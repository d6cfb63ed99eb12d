-- Warehouse orders after merging the extract (stamped 2025-03-01), then the next day's extract (2025-03-02).
WITH r AS (WITH c AS (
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
       TIMESTAMP '2025-03-01 00:00:00' AS created_at_meta
FROM (SELECT c.*, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY
             created_at DESC NULLS LAST, user_id DESC NULLS LAST, store_id DESC NULLS LAST,
             address_text DESC NULLS LAST, paid_at DESC NULLS LAST, delivery_started_at DESC NULLS LAST,
             delivered_at DESC NULLS LAST, canceled_at DESC NULLS LAST, payment_type DESC NULLS LAST,
             order_discount DESC NULLS LAST, order_cancellation_reason DESC NULLS LAST,
             delivery_cost DESC NULLS LAST) AS rn
      FROM c)
WHERE rn = 1),
     u AS (WITH c AS (
    SELECT order_id, user_id, store_id, address_text, created_at, paid_at, delivery_started_at,
           delivered_at, canceled_at,
           CASE WHEN strpos(lower(payment_type), 'сразу') > 0 THEN 'Сразу' ELSE 'постоплата курьеру' END AS payment_type,
           COALESCE(order_discount, 0) AS order_discount, order_cancellation_reason,
           COALESCE(delivery_cost, 0) AS delivery_cost
    FROM delivery_updates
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
WHERE rn = 1)
SELECT COALESCE(t.order_id, r.order_id, u.order_id) AS order_id,
       CASE WHEN t.order_id IS NOT NULL THEN t.user_id WHEN r.order_id IS NOT NULL THEN r.user_id WHEN u.order_id IS NOT NULL THEN u.user_id END AS user_id,
       CASE WHEN t.order_id IS NOT NULL THEN t.store_id WHEN r.order_id IS NOT NULL THEN r.store_id WHEN u.order_id IS NOT NULL THEN u.store_id END AS store_id,
       CASE WHEN t.order_id IS NOT NULL THEN t.address_text WHEN r.order_id IS NOT NULL THEN r.address_text WHEN u.order_id IS NOT NULL THEN u.address_text END AS address_text,
       CASE WHEN t.order_id IS NOT NULL THEN t.created_at WHEN r.order_id IS NOT NULL THEN r.created_at WHEN u.order_id IS NOT NULL THEN u.created_at END AS created_at,
       CASE WHEN u.order_id IS NOT NULL THEN u.paid_at WHEN r.order_id IS NOT NULL THEN r.paid_at WHEN t.order_id IS NOT NULL THEN t.paid_at END AS paid_at,
       CASE WHEN u.order_id IS NOT NULL THEN u.delivery_started_at WHEN r.order_id IS NOT NULL THEN r.delivery_started_at WHEN t.order_id IS NOT NULL THEN t.delivery_started_at END AS delivery_started_at,
       CASE WHEN u.order_id IS NOT NULL THEN u.delivered_at WHEN r.order_id IS NOT NULL THEN r.delivered_at WHEN t.order_id IS NOT NULL THEN t.delivered_at END AS delivered_at,
       CASE WHEN u.order_id IS NOT NULL THEN u.canceled_at WHEN r.order_id IS NOT NULL THEN r.canceled_at WHEN t.order_id IS NOT NULL THEN t.canceled_at END AS canceled_at,
       CASE WHEN t.order_id IS NOT NULL THEN t.payment_type WHEN r.order_id IS NOT NULL THEN r.payment_type WHEN u.order_id IS NOT NULL THEN u.payment_type END AS payment_type,
       CASE WHEN t.order_id IS NOT NULL THEN t.order_discount WHEN r.order_id IS NOT NULL THEN r.order_discount WHEN u.order_id IS NOT NULL THEN u.order_discount END AS order_discount,
       CASE WHEN t.order_id IS NOT NULL THEN t.order_cancellation_reason WHEN r.order_id IS NOT NULL THEN r.order_cancellation_reason WHEN u.order_id IS NOT NULL THEN u.order_cancellation_reason END AS order_cancellation_reason,
       CASE WHEN t.order_id IS NOT NULL THEN t.delivery_cost WHEN r.order_id IS NOT NULL THEN r.delivery_cost WHEN u.order_id IS NOT NULL THEN u.delivery_cost END AS delivery_cost,
       CASE WHEN t.order_id IS NOT NULL THEN t.created_at_meta WHEN r.order_id IS NOT NULL THEN r.created_at_meta WHEN u.order_id IS NOT NULL THEN u.created_at_meta END AS created_at_meta
FROM wh_orders t FULL OUTER JOIN r ON r.order_id = t.order_id
     FULL OUTER JOIN u ON u.order_id = COALESCE(t.order_id, r.order_id)
