-- The one period that holds an order's time, and the user's last period.
SELECT o.order_id, o.user_id, o.store_id, o.created_at, u.value AS user_phone, s.value AS store_address, l.value AS latest_phone
FROM {{extract_orders}} o
LEFT JOIN {{dimension_history}} u ON u.entity = 'user' AND u.entity_id = o.user_id AND u.valid_from <= o.created_at
     AND (u.valid_to IS NULL OR o.created_at < u.valid_to)
LEFT JOIN {{dimension_history}} s ON s.entity = 'store' AND s.entity_id = o.store_id AND s.valid_from <= o.created_at
     AND (s.valid_to IS NULL OR o.created_at < s.valid_to)
LEFT JOIN {{dimension_history}} l ON l.entity = 'user' AND l.entity_id = o.user_id AND l.valid_to IS NULL
