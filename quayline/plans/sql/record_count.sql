SELECT 'transactions' AS dataset, count(*) AS row_count FROM cleaned_transactions
UNION ALL
SELECT 'clickstream', count(*) FROM cleaned_clicks
