SELECT DISTINCT landed_on AS ingest_date, txn_id, user_id, amount, currency, txn_time,
       amount / coalesce(rate, 1) AS amount_in_usd
FROM typed_transactions JOIN responses_by_day USING (landed_on) LEFT JOIN quoted_rates USING (response_id, currency)
WHERE response_id IS NOT NULL
