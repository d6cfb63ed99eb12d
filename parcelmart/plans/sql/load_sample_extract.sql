-- The first 1000 rows ordered by all 25 columns ascending, NULLs first.
SELECT * FROM deliveries_raw
ORDER BY order_id NULLS FIRST, user_id NULLS FIRST, user_phone NULLS FIRST, address_text NULLS FIRST,
         created_at NULLS FIRST, paid_at NULLS FIRST, delivery_started_at NULLS FIRST, delivered_at NULLS FIRST,
         canceled_at NULLS FIRST, payment_type NULLS FIRST, item_id NULLS FIRST, item_title NULLS FIRST,
         item_category NULLS FIRST, item_quantity NULLS FIRST, item_price NULLS FIRST,
         item_canceled_quantity NULLS FIRST, item_replaced_id NULLS FIRST, order_discount NULLS FIRST,
         item_discount NULLS FIRST, order_cancellation_reason NULLS FIRST, driver_id NULLS FIRST,
         driver_phone NULLS FIRST, delivery_cost NULLS FIRST, store_id NULLS FIRST, store_address NULLS FIRST
LIMIT 1000
