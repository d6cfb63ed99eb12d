-- Daily store mart: exact money in integer units (see order_financials), rounded once per store-day.
WITH line AS (
    SELECT order_id,
           SUM(CAST(ROUND(item_price * 100) AS HUGEINT) * item_quantity
               * (10000 - CAST(ROUND(COALESCE(item_discount, 0) * 100) AS HUGEINT))) AS t6
    FROM wh_order_lines WHERE item_replaced_id IS NULL GROUP BY order_id
), hist AS (
    SELECT order_id, COUNT(*) AS n FROM wh_delivery_history GROUP BY order_id
), city AS (
    SELECT store_id,
           CASE WHEN strpos(store_address, 'Москва') > 0 THEN 'Москва'
                WHEN strpos(store_address, 'Санкт-Петербург') > 0 THEN 'Санкт-Петербург'
                WHEN strpos(store_address, 'Казань') > 0 THEN 'Казань'
                ELSE 'Неизвестно' END AS city
    FROM wh_stores
), o AS (
    SELECT o.*, CAST(o.created_at AS DATE) AS order_date,
           COALESCE(c.city, 'Неизвестно') AS city,
           COALESCE(l.t6, 0) AS t6,
           CASE WHEN o.paid_at IS NOT NULL THEN
               COALESCE(l.t6, 0) * (10000 - CAST(ROUND(COALESCE(o.order_discount, 0) * 100) AS HUGEINT))
               + CAST(ROUND(COALESCE(o.delivery_cost, 0) * 100) AS HUGEINT) * 100000000
           ELSE 0 END AS r10,
           COALESCE(h.n, 0) AS n_hist
    FROM wh_orders o
    LEFT JOIN line l ON l.order_id = o.order_id
    LEFT JOIN hist h ON h.order_id = o.order_id
    LEFT JOIN city c ON c.store_id = o.store_id
), g AS (
    SELECT order_date, store_id, city,
           COUNT(*) AS total_orders,
           COUNT(*) FILTER (WHERE paid_at IS NOT NULL) AS paid_orders,
           COUNT(*) FILTER (WHERE delivered_at IS NOT NULL) AS delivered_orders,
           COUNT(*) FILTER (WHERE canceled_at IS NOT NULL) AS canceled_orders,
           COUNT(*) FILTER (WHERE canceled_at > delivered_at) AS canceled_after_delivery,
           COUNT(*) FILTER (WHERE order_cancellation_reason IN ('Ошибка приложения', 'Проблемы с оплатой')) AS service_error_cancels,
           COUNT(DISTINCT user_id) AS unique_customers,
           SUM(t6) AS t6, SUM(r10) AS r10,
           COUNT(*) FILTER (WHERE n_hist > 1) AS orders_with_driver_change
    FROM o GROUP BY order_date, store_id, city
), d AS (
    SELECT o.order_date, o.store_id, COUNT(DISTINCT h.driver_id) AS active_drivers
    FROM wh_delivery_history h JOIN o ON o.order_id = h.order_id
    GROUP BY o.order_date, o.store_id
)
SELECT CAST(year(g.order_date) AS INTEGER) AS order_year, CAST(month(g.order_date) AS INTEGER) AS order_month,
       g.order_date, g.city, g.store_id,
       g.total_orders, g.paid_orders, g.delivered_orders, g.canceled_orders, g.canceled_after_delivery,
       g.service_error_cancels, g.unique_customers,
       CAST(SIGN(t6) * ((ABS(t6) + 5000) // 10000) AS DECIMAL(18,0)) * 0.01 AS turnover,
       CAST(SIGN(r10) * ((ABS(r10) + 50000000) // 100000000) AS DECIMAL(18,0)) * 0.01 AS revenue,
       CAST(SIGN(r10) * ((ABS(3 * r10) + 500000000) // 1000000000) AS DECIMAL(18,0)) * 0.01 AS profit,
       CAST(SIGN(r10) * ((2 * ABS(r10) + total_orders * 100000000) // (2 * total_orders * 100000000)) AS DECIMAL(18,0)) * 0.01 AS avg_check,
       CASE WHEN unique_customers > 0 THEN
           CAST((2 * total_orders * 100 + unique_customers) // (2 * unique_customers) AS DECIMAL(18,0)) * 0.01 END AS orders_per_customer,
       CASE WHEN unique_customers > 0 THEN
           CAST(SIGN(r10) * ((2 * ABS(r10) + unique_customers * 100000000) // (2 * unique_customers * 100000000)) AS DECIMAL(18,0)) * 0.01 END AS revenue_per_customer,
       g.orders_with_driver_change,
       COALESCE(d.active_drivers, 0) AS active_drivers,
       dayname(g.order_date) AS day_of_week,
       TIMESTAMP '2025-03-02 00:00:00' AS created_at
FROM g LEFT JOIN d ON d.order_date = g.order_date AND d.store_id = g.store_id
