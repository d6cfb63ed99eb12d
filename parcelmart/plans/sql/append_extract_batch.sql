-- Staging after appending the next day's extract: every row of both.
SELECT * FROM deliveries_raw UNION ALL SELECT * FROM delivery_updates
