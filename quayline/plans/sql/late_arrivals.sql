SELECT dataset, lag_days, count(*) AS row_count,
       sum(count(*)) OVER (PARTITION BY dataset ORDER BY lag_days) / sum(count(*)) OVER (PARTITION BY dataset)
           AS cumulative_share
FROM (
    SELECT 'transactions' AS dataset, (landed_on - txn_time::DATE)::INT AS lag_days FROM cleaned_transactions
    UNION ALL
    SELECT 'clickstream', (landed_on - click_time::DATE)::INT FROM cleaned_clicks
)
WHERE lag_days IS NOT NULL GROUP BY dataset, lag_days
