-- The distinct rows of the extract.
SELECT DISTINCT * FROM deliveries_raw
