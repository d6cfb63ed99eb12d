-- Rule violations of the tables built from the extract (NULL passes all but null rules).
WITH o AS (SELECT * FROM {{extract_orders}}), l AS (SELECT * FROM {{extract_order_items}}),
     u AS (SELECT * FROM {{extract_users}}), d AS (SELECT * FROM {{extract_drivers}}),
     i AS (SELECT * FROM {{extract_items}})
SELECT 'orders' AS table_name, 'null_address_text' AS rule_name, COUNT(*) FILTER (WHERE address_text IS NULL) AS violating_rows FROM o
UNION ALL SELECT 'orders', 'null_created_at', COUNT(*) FILTER (WHERE created_at IS NULL) FROM o
UNION ALL SELECT 'orders', 'bad_payment_type', COUNT(*) FILTER (WHERE payment_type NOT IN ('Сразу', 'постоплата курьеру')) FROM o
UNION ALL SELECT 'order_items', 'quantity_not_positive', COUNT(*) FILTER (WHERE item_quantity <= 0) FROM l
UNION ALL SELECT 'order_items', 'canceled_negative', COUNT(*) FILTER (WHERE item_canceled_quantity < 0) FROM l
UNION ALL SELECT 'users', 'long_user_phone', COUNT(*) FILTER (WHERE length(user_phone) > 50) FROM u
UNION ALL SELECT 'drivers', 'long_driver_phone', COUNT(*) FILTER (WHERE length(driver_phone) > 50) FROM d
UNION ALL SELECT 'items', 'long_item_category', COUNT(*) FILTER (WHERE length(item_category) > 255) FROM i
