SELECT txn_id, version_no, user_id, amount, currency, txn_time, landed_on AS valid_from, valid_to,
       list_filter([
           if(user_id IS DISTINCT FROM previous.user_id, 'user_id', NULL),
           if(amount IS DISTINCT FROM previous.amount, 'amount', NULL),
           if(currency IS DISTINCT FROM previous.currency, 'currency', NULL),
           if(txn_time IS DISTINCT FROM previous.txn_time, 'txn_time', NULL)
       ], lambda name: name IS NOT NULL AND version_no > 1) AS changed
FROM (
    SELECT *, row_number() OVER history::INT AS version_no, lead(landed_on) OVER history AS valid_to,
           lag(t) OVER history AS previous
    FROM cleaned_transactions t WHERE txn_id IS NOT NULL
    WINDOW history AS (
        PARTITION BY txn_id
        ORDER BY landed_on, txn_time NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST, user_id NULLS FIRST
    )
    QUALIFY count(*) OVER (PARTITION BY txn_id) > 1
)
