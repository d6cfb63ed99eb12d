-- Warehouse orders merged with the extract's orders: new orders whole, known ones take only the status times.
WITH b AS (SELECT * FROM {{extract_orders}})
SELECT COALESCE(t.order_id, b.order_id) AS order_id,
       CASE WHEN t.order_id IS NOT NULL THEN t.user_id ELSE b.user_id END AS user_id,
       CASE WHEN t.order_id IS NOT NULL THEN t.store_id ELSE b.store_id END AS store_id,
       CASE WHEN t.order_id IS NOT NULL THEN t.address_text ELSE b.address_text END AS address_text,
       CASE WHEN t.order_id IS NOT NULL THEN t.created_at ELSE b.created_at END AS created_at,
       CASE WHEN b.order_id IS NOT NULL THEN b.paid_at ELSE t.paid_at END AS paid_at,
       CASE WHEN b.order_id IS NOT NULL THEN b.delivery_started_at ELSE t.delivery_started_at END AS delivery_started_at,
       CASE WHEN b.order_id IS NOT NULL THEN b.delivered_at ELSE t.delivered_at END AS delivered_at,
       CASE WHEN b.order_id IS NOT NULL THEN b.canceled_at ELSE t.canceled_at END AS canceled_at,
       CASE WHEN t.order_id IS NOT NULL THEN t.payment_type ELSE b.payment_type END AS payment_type,
       CASE WHEN t.order_id IS NOT NULL THEN t.order_discount ELSE b.order_discount END AS order_discount,
       CASE WHEN t.order_id IS NOT NULL THEN t.order_cancellation_reason ELSE b.order_cancellation_reason END AS order_cancellation_reason,
       CASE WHEN t.order_id IS NOT NULL THEN t.delivery_cost ELSE b.delivery_cost END AS delivery_cost,
       CASE WHEN t.order_id IS NOT NULL THEN t.created_at_meta ELSE TIMESTAMP '2025-03-02 00:00:00' END AS created_at_meta
FROM wh_orders t FULL OUTER JOIN b ON b.order_id = t.order_id
