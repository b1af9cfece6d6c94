SELECT user_id, count(txn) AS txn_count, count(click) AS click_count
FROM (
    SELECT user_id, 1 AS txn FROM cleaned_transactions
    UNION ALL BY NAME
    SELECT user_id, 1 AS click FROM cleaned_clicks
)
WHERE user_id IS NOT NULL GROUP BY ALL
