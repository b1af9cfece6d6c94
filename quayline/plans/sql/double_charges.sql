SELECT txn_id, user_id, amount, currency, txn_time,
       lag(txn_id) OVER series AS previous_txn_id, lag(txn_time) OVER series AS previous_time
FROM cleaned_transactions WHERE txn_id || user_id || currency || txn_time IS NOT NULL AND amount > 0
WINDOW series AS (PARTITION BY user_id, amount, currency ORDER BY txn_time, txn_id)
QUALIFY previous_txn_id <> txn_id AND txn_time <= previous_time + INTERVAL 60 SECOND
