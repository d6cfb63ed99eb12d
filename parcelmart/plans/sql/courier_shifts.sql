-- Shifts end where a courier takes no order for more than four hours after the latest end so far.
WITH held AS (
    SELECT DISTINCT driver_id, order_id, assigned_at, GREATEST(assigned_at, COALESCE(removed_at, assigned_at)) AS until
    FROM wh_delivery_history WHERE driver_id IS NOT NULL AND assigned_at IS NOT NULL
), marked AS (
    SELECT *, assigned_at > MAX(until) OVER (PARTITION BY driver_id ORDER BY assigned_at, until, order_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 4 HOUR AS breaks FROM held
), numbered AS (
    SELECT *, SUM(CASE WHEN breaks THEN 1 ELSE 0 END) OVER (PARTITION BY driver_id ORDER BY assigned_at, until, order_id
                                                            ROWS UNBOUNDED PRECEDING) AS shift FROM marked
)
SELECT driver_id, MIN(assigned_at) AS shift_start, MAX(until) AS shift_end, COUNT(DISTINCT order_id) AS orders
FROM numbered GROUP BY driver_id, shift
