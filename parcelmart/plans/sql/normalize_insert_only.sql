-- Row counts after an insert-only load: existing rows plus new non-NULL keys, new line pairs,
-- and courier assignment tuples not already present (compared NULL-safely).
WITH a AS (SELECT * FROM {{courier_assignments}})
SELECT 'users' AS table_name, (SELECT COUNT(*) FROM wh_users)
       + (SELECT COUNT(DISTINCT user_id) FROM deliveries_raw WHERE user_id IS NOT NULL
          AND user_id NOT IN (SELECT user_id FROM wh_users)) AS row_count
UNION ALL SELECT 'stores', (SELECT COUNT(*) FROM wh_stores)
       + (SELECT COUNT(DISTINCT store_id) FROM deliveries_raw WHERE store_id IS NOT NULL
          AND store_id NOT IN (SELECT store_id FROM wh_stores))
UNION ALL SELECT 'items', (SELECT COUNT(*) FROM wh_products)
       + (SELECT COUNT(DISTINCT item_id) FROM deliveries_raw WHERE item_id IS NOT NULL
          AND item_id NOT IN (SELECT item_id FROM wh_products))
UNION ALL SELECT 'drivers', (SELECT COUNT(*) FROM wh_couriers)
       + (SELECT COUNT(DISTINCT driver_id) FROM deliveries_raw WHERE driver_id IS NOT NULL
          AND driver_id NOT IN (SELECT driver_id FROM wh_couriers))
UNION ALL SELECT 'orders', (SELECT COUNT(*) FROM wh_orders)
       + (SELECT COUNT(DISTINCT order_id) FROM deliveries_raw WHERE order_id IS NOT NULL
          AND order_id NOT IN (SELECT order_id FROM wh_orders))
UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM wh_order_lines)
       + (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, item_id FROM deliveries_raw
                                WHERE order_id IS NOT NULL AND item_id IS NOT NULL) p
          WHERE NOT EXISTS (SELECT 1 FROM wh_order_lines w WHERE w.order_id = p.order_id AND w.item_id = p.item_id))
UNION ALL SELECT 'delivery_history', (SELECT COUNT(*) FROM wh_delivery_history)
       + (SELECT COUNT(*) FROM a WHERE NOT EXISTS (
             SELECT 1 FROM wh_delivery_history h
             WHERE h.order_id IS NOT DISTINCT FROM a.order_id AND h.driver_id IS NOT DISTINCT FROM a.driver_id
               AND h.assigned_at IS NOT DISTINCT FROM a.assigned_at
               AND h.is_final_driver IS NOT DISTINCT FROM a.is_final_driver))
