SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY usd_total DESC, user_id)::INT AS place,
       user_id, txn_count, usd_total, usd_total / sum(usd_total) OVER (PARTITION BY week_start) AS week_share
FROM (
    SELECT date_trunc('week', txn_time)::DATE AS week_start, user_id, count(*) AS txn_count,
           sum(amount_in_usd) AS usd_total
    FROM usd_transactions WHERE user_id IS NOT NULL AND txn_time IS NOT NULL AND amount > 0 AND isfinite(amount)
    GROUP BY ALL
)
QUALIFY place <= 10
