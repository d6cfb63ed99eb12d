-- Extract rows breaking at least one load rule, with the broken rule names in ascending order
-- (list_distinct drops the NULL entries of rules a row passes).
SELECT * FROM (
    SELECT *, list_sort(list_distinct([
           CASE WHEN item_canceled_quantity < 0 THEN 'canceled_negative' END,
           CASE WHEN length(driver_phone) > 50 THEN 'long_driver_phone' END,
           CASE WHEN length(item_category) > 100 THEN 'long_item_category' END,
           CASE WHEN length(item_title) > 255 THEN 'long_item_title' END,
           CASE WHEN length(payment_type) > 50 THEN 'long_payment_type' END,
           CASE WHEN length(order_cancellation_reason) > 255 THEN 'long_reason' END,
           CASE WHEN length(user_phone) > 50 THEN 'long_user_phone' END,
           CASE WHEN address_text IS NULL THEN 'null_address_text' END,
           CASE WHEN created_at IS NULL THEN 'null_created_at' END,
           CASE WHEN item_id IS NULL THEN 'null_item_id' END,
           CASE WHEN item_price IS NULL THEN 'null_item_price' END,
           CASE WHEN item_quantity IS NULL THEN 'null_item_quantity' END,
           CASE WHEN order_id IS NULL THEN 'null_order_id' END,
           CASE WHEN store_id IS NULL THEN 'null_store_id' END,
           CASE WHEN user_id IS NULL THEN 'null_user_id' END,
           CASE WHEN item_quantity <= 0 THEN 'quantity_not_positive' END
           ])) AS failed_rules
    FROM deliveries_raw)
WHERE len(failed_rules) > 0
