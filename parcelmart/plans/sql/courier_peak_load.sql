-- Per courier-day: assignments, and the most orders held at once (half-open intervals; unreleased orders stay held).
WITH a AS (
    SELECT order_id, driver_id, assigned_at, MAX(removed_at) AS removed_at, CAST(assigned_at AS DATE) AS work_date
    FROM wh_delivery_history WHERE driver_id IS NOT NULL AND assigned_at IS NOT NULL
    GROUP BY order_id, driver_id, assigned_at
), e AS (
    SELECT driver_id, assigned_at AS t, 1 AS delta FROM a WHERE removed_at IS NULL OR removed_at >= assigned_at
    UNION ALL
    SELECT driver_id, removed_at AS t, -1 AS delta FROM a WHERE removed_at >= assigned_at
), p AS (
    SELECT driver_id, CAST(t AS DATE) AS work_date, MAX(GREATEST(open, open - delta)) AS peak FROM (
        SELECT driver_id, t, delta,
               SUM(delta) OVER (PARTITION BY driver_id ORDER BY t, delta
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open
        FROM e) GROUP BY ALL
)
SELECT c.driver_id, c.work_date, c.assignments, COALESCE(p.peak, 0) AS peak_concurrent
FROM (SELECT driver_id, work_date, COUNT(*) AS assignments FROM a GROUP BY driver_id, work_date) c
LEFT JOIN p ON p.driver_id = c.driver_id AND p.work_date = c.work_date
