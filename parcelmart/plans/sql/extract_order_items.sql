-- Lines per (order, item): summed quantities (NULL as 0), plain means of price and discount (NULL as 0)
-- rounded half away from zero, greatest replaced id.
SELECT order_id, item_id,
       SUM(COALESCE(item_quantity, 0)) AS item_quantity,
       SUM(COALESCE(item_canceled_quantity, 0)) AS item_canceled_quantity,
       CAST((2 * SUM(CAST(ROUND(COALESCE(item_price, 0) * 100) AS HUGEINT)) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(18,0)) * 0.01 AS item_price,
       CAST((2 * SUM(CAST(ROUND(COALESCE(item_discount, 0) * 100) AS HUGEINT)) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(18,0)) * 0.01 AS item_discount,
       MAX(item_replaced_id) AS item_replaced_id
FROM deliveries_raw
WHERE order_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY order_id, item_id
