WITH clicks AS (SELECT * FROM cleaned_clicks WHERE session_id IS NOT NULL AND click_time IS NOT NULL),
product_step AS (SELECT session_id, min(click_time) AS reached FROM clicks WHERE page LIKE '/product/%' GROUP BY ALL),
cart_step AS (
    SELECT session_id, min(click_time) AS reached FROM clicks JOIN product_step p USING (session_id)
    WHERE page = '/cart' AND click_time > p.reached GROUP BY ALL
),
checkouts AS (SELECT * FROM clicks JOIN cart_step USING (session_id) WHERE page = '/checkout' AND click_time > reached),
payments AS (
    SELECT session_id FROM checkouts JOIN cleaned_transactions USING (user_id)
    WHERE amount > 0 AND txn_time BETWEEN click_time AND click_time + INTERVAL 30 MINUTE
)
SELECT start_date, count(*) AS session_count,
       count(*) FILTER (session_id IN (SELECT session_id FROM product_step)) AS viewed,
       count(*) FILTER (session_id IN (SELECT session_id FROM cart_step)) AS carted,
       count(*) FILTER (session_id IN (SELECT session_id FROM checkouts)) AS checked_out,
       count(*) FILTER (session_id IN (SELECT session_id FROM payments)) AS paid
FROM (SELECT session_id, min(click_time)::DATE AS start_date FROM clicks GROUP BY ALL) GROUP BY ALL
