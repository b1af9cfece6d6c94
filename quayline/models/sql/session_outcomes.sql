SELECT session_id,
       EXISTS (
           FROM cleaned_clicks c JOIN cleaned_transactions USING (user_id)
           WHERE c.session_id = s.session_id AND click_time IS NOT NULL
               AND txn_time BETWEEN started AND ended + INTERVAL 30 MINUTE
       ) AS purchased,
       (SELECT max(landed_on) FROM raw_clickstream) - started::DATE AS age_days
FROM (SELECT session_id, min(click_time) AS started, max(click_time) AS ended FROM cleaned_clicks GROUP BY ALL) s
WHERE session_id IS NOT NULL AND started IS NOT NULL
