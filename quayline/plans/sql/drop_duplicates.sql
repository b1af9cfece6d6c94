SELECT DISTINCT txn_id, user_id, if(isnan(amount), NULL, amount) AS amount, currency, txn_time FROM raw_transactions
