-- Days on which an item's most frequent line price differs from its previous day with lines.
WITH counted AS (
    SELECT l.item_id, CAST(o.created_at AS DATE) AS price_date, l.item_price, COUNT(*) AS lines
    FROM wh_order_lines l JOIN wh_orders o USING (order_id) GROUP BY ALL
), usual AS (
    SELECT item_id, price_date, item_price AS new_price FROM counted
    QUALIFY ROW_NUMBER() OVER (PARTITION BY item_id, price_date ORDER BY lines DESC, item_price) = 1
), steps AS (
    SELECT item_id, price_date, LAG(price_date) OVER w AS previous_date, LAG(new_price) OVER w AS old_price, new_price
    FROM usual WINDOW w AS (PARTITION BY item_id ORDER BY price_date)
)
SELECT * FROM steps WHERE previous_date IS NOT NULL AND old_price <> new_price
