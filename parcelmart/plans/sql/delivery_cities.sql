-- Orders and customers per cleaned delivery city (Unicode white space trimmed, empty is NULL).
WITH c AS (SELECT user_id,
                  NULLIF(regexp_replace(split_part(address_text, ',', 1),
                         '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g'), '') AS city
           FROM wh_orders)
SELECT city, COUNT(*) AS orders, COUNT(DISTINCT user_id) AS customers FROM c GROUP BY city
