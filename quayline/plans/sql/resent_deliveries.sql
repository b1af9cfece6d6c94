WITH landings AS (
    SELECT 'transactions' AS dataset, min(landed_on) AS first_landed_on, list(DISTINCT landed_on) AS days
    FROM typed_transactions GROUP BY txn_id, user_id, amount, currency, txn_time
    UNION ALL
    SELECT 'clickstream', min(landed_on), list(DISTINCT landed_on)
    FROM typed_clicks GROUP BY user_id, session_id, page_url, click_time, device, location
)
SELECT dataset, first_landed_on, landed_on, count(*) AS shared_rows, shared_rows / max(new_rows) AS share,
       share >= 0.5 AS is_resent
FROM (SELECT *, unnest(days) AS landed_on FROM landings)
JOIN (SELECT dataset, first_landed_on, count(*) AS new_rows FROM landings GROUP BY ALL) USING (dataset, first_landed_on)
WHERE landed_on > first_landed_on
GROUP BY dataset, first_landed_on, landed_on
