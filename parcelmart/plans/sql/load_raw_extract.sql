-- The extract with exactly-empty text turned into NULL.
SELECT order_id, user_id, NULLIF(user_phone, '') AS user_phone, NULLIF(address_text, '') AS address_text,
       created_at, paid_at, delivery_started_at, delivered_at, canceled_at, NULLIF(payment_type, '') AS payment_type,
       item_id, NULLIF(item_title, '') AS item_title, NULLIF(item_category, '') AS item_category, item_quantity,
       item_price, item_canceled_quantity, item_replaced_id, order_discount, item_discount,
       NULLIF(order_cancellation_reason, '') AS order_cancellation_reason, driver_id,
       NULLIF(driver_phone, '') AS driver_phone, delivery_cost, store_id, NULLIF(store_address, '') AS store_address
FROM deliveries_raw
