SELECT txn_id, user_id, amount, currency, txn_time, if(rate IS NULL, 'imputed', 'test') AS row_kind
FROM cleaned_transactions LEFT JOIN current_rates USING (currency)
WHERE rate IS NULL OR txn_time >= (SELECT max(landed_on) - 6 FROM raw_transactions)
