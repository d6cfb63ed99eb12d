-- Warehouse users merged with the extract's users: batch phone wins, first load stamp kept.
WITH b AS (SELECT * FROM {{extract_users}})
SELECT COALESCE(b.user_id, t.user_id) AS user_id,
       CASE WHEN b.user_id IS NOT NULL THEN b.user_phone ELSE t.user_phone END AS user_phone,
       CASE WHEN t.user_id IS NOT NULL THEN t.created_at ELSE TIMESTAMP '2025-03-02 00:00:00' END AS created_at
FROM wh_users t FULL OUTER JOIN b ON b.user_id = t.user_id
