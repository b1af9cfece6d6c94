SELECT *, CASE WHEN time_text IS NULL THEN 'missing' WHEN utc_time IS NULL THEN 'unreadable' ELSE 'ok' END AS status
FROM (
    SELECT 'transactions' AS dataset, time_text, txn_time AS utc_time FROM typed_transactions
    UNION ALL
    SELECT 'clickstream', time_text, click_time FROM typed_clicks
)
