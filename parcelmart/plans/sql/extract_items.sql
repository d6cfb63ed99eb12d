-- One title and category per item, from the same (latest) row; ties by title, then category (NULL lowest).
SELECT item_id, item_title, item_category, TIMESTAMP '2025-03-02 00:00:00' AS created_at
FROM (SELECT item_id, item_title, item_category,
             ROW_NUMBER() OVER (PARTITION BY item_id
                                ORDER BY created_at DESC NULLS LAST, item_title DESC, item_category DESC NULLS LAST) AS rn
      FROM deliveries_raw WHERE item_id IS NOT NULL AND item_title IS NOT NULL)
WHERE rn = 1
