SELECT currency,
       CASE WHEN currency IS NULL THEN 'missing' WHEN rate IS NOT NULL THEN 'matched'
            WHEN translate(trim(currency, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                IN (SELECT currency FROM current_rates) THEN 'near_miss'
            ELSE 'unknown' END AS outcome,
       coalesce(rate, 1) AS rate_used, txn_count, usd_total
FROM (SELECT currency, count(*) AS txn_count, sum(amount_in_usd) AS usd_total FROM usd_transactions GROUP BY ALL)
LEFT JOIN current_rates USING (currency)
