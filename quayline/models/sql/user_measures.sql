SELECT user_id, count(*) - count(paid) AS click_count, count(DISTINCT session_id) AS session_count,
       count(paid) AS txn_count,
       coalesce(sum(amount_in_usd) FILTER (amount_in_usd > 0 AND isfinite(amount_in_usd)), 0) AS gross_usd
FROM (SELECT *, 1 AS paid FROM usd_transactions UNION ALL BY NAME FROM cleaned_clicks)
WHERE user_id IS NOT NULL GROUP BY ALL
