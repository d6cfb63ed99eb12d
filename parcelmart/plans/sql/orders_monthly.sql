-- Monthly store view over the rounded daily mart: sums, and plain means of daily values (half-up, exact).
SELECT order_year, order_month, city, store_id,
       SUM(total_orders) AS total_orders, SUM(paid_orders) AS paid_orders,
       SUM(delivered_orders) AS delivered_orders, SUM(canceled_orders) AS canceled_orders,
       SUM(canceled_after_delivery) AS canceled_after_delivery, SUM(service_error_cancels) AS service_error_cancels,
       CAST((2 * SUM(unique_customers) * 100 + COUNT(unique_customers)) // (2 * COUNT(unique_customers)) AS DECIMAL(18,0)) * 0.01 AS avg_unique_customers,
       SUM(turnover) AS turnover, SUM(revenue) AS revenue, SUM(profit) AS profit,
       CAST(SIGN(SUM(avg_check)) * ((2 * ABS(SUM(CAST(avg_check * 100 AS HUGEINT))) + COUNT(avg_check)) // (2 * COUNT(avg_check))) AS DECIMAL(18,0)) * 0.01 AS avg_check,
       CAST((2 * SUM(CAST(orders_per_customer * 100 AS HUGEINT)) + COUNT(orders_per_customer)) // (2 * COUNT(orders_per_customer)) AS DECIMAL(18,0)) * 0.01 AS orders_per_customer,
       CAST(SIGN(SUM(revenue_per_customer)) * ((2 * ABS(SUM(CAST(revenue_per_customer * 100 AS HUGEINT))) + COUNT(revenue_per_customer)) // (2 * COUNT(revenue_per_customer))) AS DECIMAL(18,0)) * 0.01 AS revenue_per_customer,
       SUM(orders_with_driver_change) AS orders_with_driver_change,
       CAST((2 * SUM(active_drivers) * 100 + COUNT(active_drivers)) // (2 * COUNT(active_drivers)) AS DECIMAL(18,0)) * 0.01 AS avg_active_drivers
FROM {{orders_daily}}
GROUP BY order_year, order_month, city, store_id
