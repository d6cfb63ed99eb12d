-- Child rows whose non-NULL reference has no parent, per foreign key of the freshly built tables.
WITH o AS (SELECT * FROM {{extract_orders}}), l AS (SELECT * FROM {{extract_order_items}}),
     h AS (SELECT * FROM {{extract_delivery_history}}), u AS (SELECT * FROM {{extract_users}}),
     s AS (SELECT * FROM {{extract_stores}}), i AS (SELECT * FROM {{extract_items}}),
     d AS (SELECT * FROM {{extract_drivers}})
SELECT 'orders.user_id' AS fk_name, COUNT(*) AS orphan_rows, COUNT(DISTINCT user_id) AS orphan_values
  FROM o WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u)
UNION ALL SELECT 'orders.store_id', COUNT(*), COUNT(DISTINCT store_id)
  FROM o WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM s)
UNION ALL SELECT 'order_items.order_id', COUNT(*), COUNT(DISTINCT order_id)
  FROM l WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o)
UNION ALL SELECT 'order_items.item_id', COUNT(*), COUNT(DISTINCT item_id)
  FROM l WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM i)
UNION ALL SELECT 'order_items.item_replaced_id', COUNT(*), COUNT(DISTINCT item_replaced_id)
  FROM l WHERE item_replaced_id IS NOT NULL AND item_replaced_id NOT IN (SELECT item_id FROM i)
UNION ALL SELECT 'delivery_history.order_id', COUNT(*), COUNT(DISTINCT order_id)
  FROM h WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o)
UNION ALL SELECT 'delivery_history.driver_id', COUNT(*), COUNT(DISTINCT driver_id)
  FROM h WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM d)
