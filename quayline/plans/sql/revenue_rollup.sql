SELECT CASE grouping(txn_date, currency) WHEN 0 THEN 'day_currency' WHEN 1 THEN 'day' ELSE 'total' END AS grain,
       txn_date, currency, count(*) AS txn_count, count(DISTINCT user_id) AS payers,
       coalesce(sum(amount_in_usd) FILTER (amount_in_usd > 0), 0) AS gross_usd,
       coalesce(sum(amount_in_usd) FILTER (amount_in_usd < 0), 0) AS refunds_usd,
       coalesce(sum(amount_in_usd), 0) AS net_usd
FROM (SELECT *, txn_time::DATE AS txn_date FROM usd_transactions) GROUP BY ROLLUP (txn_date, currency)
