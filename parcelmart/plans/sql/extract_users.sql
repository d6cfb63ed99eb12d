-- One phone per user: the latest row's phone (NULL creation time earliest), ties to the greatest phone.
SELECT user_id, user_phone, TIMESTAMP '2025-03-02 00:00:00' AS created_at
FROM (SELECT user_id, user_phone,
             ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, user_phone DESC) AS rn
      FROM deliveries_raw WHERE user_id IS NOT NULL AND user_phone IS NOT NULL)
WHERE rn = 1
