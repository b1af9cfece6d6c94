WITH numbered AS (
    SELECT *, count(*) FILTER (status = 'ok') OVER (ORDER BY fetched_at, response_id) + 1 AS recency
    FROM judged_responses
),
outages AS (
    SELECT first(n.response_id ORDER BY n.fetched_at, n.response_id) AS first_response_id,
           min(n.fetched_at) AS started_at, min(g.fetched_at) AS recovered_at, count(*) AS failures
    FROM numbered n LEFT JOIN good_responses g USING (recency) WHERE n.status <> 'ok' GROUP BY recency
)
SELECT *, (
    SELECT count(*) FROM cleaned_transactions
    WHERE txn_time >= started_at AND (txn_time < recovered_at OR recovered_at IS NULL)
) AS txn_count
FROM outages
