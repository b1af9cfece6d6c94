SELECT t.* REPLACE (if(isnan(amount), NULL, amount) AS amount), coalesce(rate, 1) AS rate
FROM raw_transactions t LEFT JOIN current_rates USING (currency)
