SELECT * FROM (
    SELECT txn_id, user_id, amount, currency, time_text AS txn_time, landed_on,
           list_filter([
               if(txn_id IS NULL, 'no_txn_id', NULL), if(user_id IS NULL, 'no_user_id', NULL),
               if(amount IS NULL, 'no_amount', NULL),
               CASE WHEN currency IS NULL THEN 'no_currency' WHEN rate IS NULL THEN 'unknown_currency' END,
               CASE WHEN time_text IS NULL THEN 'no_time' WHEN t.txn_time IS NULL THEN 'unreadable_time' END
           ], lambda reason: reason IS NOT NULL) AS reasons
    FROM typed_transactions t LEFT JOIN current_rates USING (currency)
)
WHERE len(reasons) > 0
