-- Monthly cohorts of new customers and the share ordering again in each later month.
WITH o AS (SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month
           FROM {{apply_delivery_updates}} WHERE created_at IS NOT NULL),
     c AS (SELECT user_id, MIN(month) AS cohort_month FROM o GROUP BY 1),
     size AS (SELECT cohort_month, COUNT(*) AS customers FROM c GROUP BY 1),
     grid AS (SELECT cohort_month, customers, CAST(UNNEST(range(0, 1 + date_diff('month', cohort_month,
                     (SELECT MAX(month) FROM o)))) AS INTEGER) AS months_since FROM size),
     a AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since,
                  COUNT(DISTINCT user_id) AS active FROM o JOIN c USING (user_id) GROUP BY 1, 2)
SELECT grid.cohort_month, grid.months_since, customers, COALESCE(active, 0) AS active_customers,
       CAST(ROUND(CAST(COALESCE(active, 0) AS DECIMAL(20,8)) / customers, 4) AS DECIMAL(5,4)) AS retention
FROM grid LEFT JOIN a USING (cohort_month, months_since)
