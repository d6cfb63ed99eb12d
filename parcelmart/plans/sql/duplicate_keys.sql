-- Keys on more than one row (rows with a NULL key part skipped), per rule.
WITH r AS (
  SELECT 'wh_users' AS t, 'user_id' AS k, COUNT(*) AS n FROM wh_users WHERE user_id IS NOT NULL GROUP BY user_id
  UNION ALL SELECT 'wh_stores', 'store_id', COUNT(*) FROM wh_stores WHERE store_id IS NOT NULL GROUP BY store_id
  UNION ALL SELECT 'wh_products', 'item_id', COUNT(*) FROM wh_products WHERE item_id IS NOT NULL GROUP BY item_id
  UNION ALL SELECT 'wh_couriers', 'driver_id', COUNT(*) FROM wh_couriers WHERE driver_id IS NOT NULL GROUP BY driver_id
  UNION ALL SELECT 'wh_orders', 'order_id', COUNT(*) FROM wh_orders WHERE order_id IS NOT NULL GROUP BY order_id
  UNION ALL SELECT 'wh_order_lines', 'order_item_id', COUNT(*) FROM wh_order_lines WHERE order_item_id IS NOT NULL GROUP BY order_item_id
  UNION ALL SELECT 'wh_order_lines', 'order_id,item_id', COUNT(*) FROM wh_order_lines
            WHERE order_id IS NOT NULL AND item_id IS NOT NULL GROUP BY order_id, item_id
  UNION ALL SELECT 'wh_delivery_history', 'delivery_id', COUNT(*) FROM wh_delivery_history WHERE delivery_id IS NOT NULL GROUP BY delivery_id
  UNION ALL SELECT 'wh_delivery_history', 'order_id,driver_id,assigned_at,is_final_driver', COUNT(*) FROM wh_delivery_history
            WHERE order_id IS NOT NULL AND driver_id IS NOT NULL AND assigned_at IS NOT NULL AND is_final_driver IS NOT NULL
            GROUP BY order_id, driver_id, assigned_at, is_final_driver
  UNION ALL SELECT 'deliveries_raw', 'order_id,item_id,driver_id', COUNT(*) FROM deliveries_raw
            WHERE order_id IS NOT NULL AND item_id IS NOT NULL AND driver_id IS NOT NULL GROUP BY order_id, item_id, driver_id
)
SELECT t AS table_name, k AS key_columns, COUNT(*) FILTER (WHERE n > 1) AS duplicated_keys,
       COALESCE(SUM(n - 1) FILTER (WHERE n > 1), 0) AS excess_rows
FROM r GROUP BY t, k
