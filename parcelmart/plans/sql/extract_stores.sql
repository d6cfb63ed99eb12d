-- One address per store: the latest row's address, ties to the greatest address.
SELECT store_id, store_address, TIMESTAMP '2025-03-02 00:00:00' AS created_at
FROM (SELECT store_id, store_address,
             ROW_NUMBER() OVER (PARTITION BY store_id ORDER BY created_at DESC NULLS LAST, store_address DESC) AS rn
      FROM deliveries_raw WHERE store_id IS NOT NULL AND store_address IS NOT NULL)
WHERE rn = 1
