SELECT mode(currency) AS currency FROM cleaned_transactions
WHERE (txn_time >= (SELECT max(landed_on) - 6 FROM raw_transactions)) IS NOT TRUE
