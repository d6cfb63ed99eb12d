-- Periods during which a phone or address held, from consecutive equal values.
WITH seen AS (
    SELECT 'user' AS entity, user_id AS entity_id, user_phone AS value, created_at AS valid_from FROM deliveries_raw
    UNION ALL SELECT 'driver', driver_id, driver_phone, created_at FROM deliveries_raw
    UNION ALL SELECT 'store', store_id, store_address, created_at FROM deliveries_raw
), one AS (
    SELECT entity, entity_id, valid_from, MAX(value) AS value FROM seen
    WHERE entity_id IS NOT NULL AND value IS NOT NULL AND valid_from IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, LAG(value) OVER (PARTITION BY entity, entity_id ORDER BY valid_from) AS before FROM one
)
SELECT entity, entity_id, value, valid_from,
       LEAD(valid_from) OVER (PARTITION BY entity, entity_id ORDER BY valid_from) AS valid_to
FROM marked WHERE before IS DISTINCT FROM value
