-- Canceled orders per cancel day, store and exact reason.
SELECT CAST(canceled_at AS DATE) AS cancel_date, store_id, order_cancellation_reason AS reason,
       COUNT(*) AS canceled_orders,
       COUNT(*) FILTER (WHERE canceled_at > delivered_at) AS after_delivery,
       COUNT(*) FILTER (WHERE order_cancellation_reason IN ('Ошибка приложения', 'Проблемы с оплатой')) AS service_error
FROM wh_orders WHERE canceled_at IS NOT NULL
GROUP BY 1, 2, 3
