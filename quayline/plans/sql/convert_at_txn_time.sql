SELECT txn_id, user_id, amount, currency, txn_time, response_id, used AS rate, amount / used AS amount_in_usd
FROM (
    SELECT t.*, g.response_id, if(g.response_id IS NULL, NULL, coalesce(q.rate, 1)) AS used
    FROM cleaned_transactions t
    ASOF LEFT JOIN (SELECT fetched_at, max(response_id) AS response_id FROM good_responses GROUP BY ALL) g
        ON txn_time >= g.fetched_at
    LEFT JOIN quoted_rates q ON q.response_id = g.response_id AND q.currency = t.currency
)
