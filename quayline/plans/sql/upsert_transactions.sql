SELECT txn_id, user_id, amount, currency, txn_time, amount / coalesce(rate, 1) AS amount_in_usd, landed_on
FROM typed_transactions LEFT JOIN current_rates USING (currency) WHERE txn_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY txn_id ORDER BY landed_on DESC, txn_time DESC, amount DESC, currency DESC, user_id DESC
) = 1
