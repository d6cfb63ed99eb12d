-- The five newest order summaries, ties to the greater order id.
SELECT * FROM {{order_summary}} ORDER BY created_at DESC NULLS LAST, order_id DESC LIMIT 5
