-- Warehouse stores merged with the extract's stores: batch address wins, first load stamp kept.
WITH b AS (SELECT * FROM {{extract_stores}})
SELECT COALESCE(b.store_id, t.store_id) AS store_id,
       CASE WHEN b.store_id IS NOT NULL THEN b.store_address ELSE t.store_address END AS store_address,
       CASE WHEN t.store_id IS NOT NULL THEN t.created_at ELSE TIMESTAMP '2025-03-02 00:00:00' END AS created_at
FROM wh_stores t FULL OUTER JOIN b ON b.store_id = t.store_id
