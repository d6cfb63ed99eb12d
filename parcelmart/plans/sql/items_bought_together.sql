-- Item pairs sharing an order, with single counts and lift.
WITH b AS (SELECT DISTINCT order_id, item_id FROM wh_order_lines WHERE item_replaced_id IS NULL),
     n AS (SELECT item_id, COUNT(*) AS orders FROM b GROUP BY 1),
     p AS (SELECT x.item_id, y.item_id AS other_item_id, COUNT(*) AS orders_together
           FROM b x JOIN b y ON x.order_id = y.order_id AND x.item_id < y.item_id GROUP BY 1, 2)
SELECT p.item_id, p.other_item_id, p.orders_together, n.orders AS item_orders, m.orders AS other_item_orders,
       CAST(p.orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM b) / (n.orders * m.orders) AS lift
FROM p JOIN n ON n.item_id = p.item_id JOIN n m ON m.item_id = p.other_item_id
