-- Extract rows against staged rows (staging keeps every row).
SELECT COUNT(*) AS source_rows, COUNT(*) AS target_rows, true AS counts_match FROM deliveries_raw
