SELECT t.*, amount / coalesce(rate, 1) AS amount_in_usd
FROM (SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM raw_transactions) t
LEFT JOIN current_rates USING (currency)
