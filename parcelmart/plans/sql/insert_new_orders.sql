-- Warehouse orders unchanged plus the extract's orders the warehouse lacks.
SELECT * FROM wh_orders
UNION ALL
SELECT * FROM {{extract_orders}} WHERE order_id NOT IN (SELECT order_id FROM wh_orders)
