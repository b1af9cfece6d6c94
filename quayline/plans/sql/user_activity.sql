SELECT user_id, coalesce(c.n, 0) AS click_count, coalesce(sessions, 0) AS session_count, coalesce(t.n, 0) AS txn_count,
       usd_total, least(c.earliest, t.earliest) AS first_seen, greatest(c.latest, t.latest) AS last_seen, main_device
FROM (
    SELECT user_id, count(*) AS n, count(DISTINCT session_id) AS sessions, min(click_time) AS earliest,
           max(click_time) AS latest
    FROM cleaned_clicks GROUP BY ALL
) c
FULL JOIN (
    SELECT user_id, count(*) AS n, sum(amount_in_usd) AS usd_total, min(txn_time) AS earliest, max(txn_time) AS latest
    FROM usd_transactions GROUP BY ALL
) t USING (user_id)
LEFT JOIN (
    SELECT user_id, first(device ORDER BY n DESC, device) AS main_device
    FROM (SELECT user_id, device, count(*) AS n FROM cleaned_clicks WHERE device IS NOT NULL GROUP BY ALL) GROUP BY ALL
) USING (user_id)
WHERE user_id IS NOT NULL
