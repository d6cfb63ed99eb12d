-- One phone per courier: the latest row's phone, ties to the greatest phone.
SELECT driver_id, driver_phone, TIMESTAMP '2025-03-02 00:00:00' AS created_at
FROM (SELECT driver_id, driver_phone,
             ROW_NUMBER() OVER (PARTITION BY driver_id ORDER BY created_at DESC NULLS LAST, driver_phone DESC) AS rn
      FROM deliveries_raw WHERE driver_id IS NOT NULL AND driver_phone IS NOT NULL)
WHERE rn = 1
