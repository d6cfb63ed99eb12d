-- Distinct order rows of the extract, values unchanged.
SELECT DISTINCT order_id, user_id, address_text, created_at, paid_at, delivery_started_at, delivered_at,
       canceled_at, payment_type, order_discount, order_cancellation_reason, delivery_cost, store_id
FROM deliveries_raw
