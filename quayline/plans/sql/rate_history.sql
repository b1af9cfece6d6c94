SELECT rate_date, currency, rate, response_id, (rate_date - fetched_at::DATE)::INT AS age_days
FROM (
    SELECT rate_date, (SELECT max(recency) FROM good_responses WHERE fetched_at::DATE <= rate_date) AS recency
    FROM (
        SELECT unnest(generate_series(min(fetched_at)::DATE, max(fetched_at)::DATE, INTERVAL 1 DAY))::DATE AS rate_date
        FROM judged_responses
    )
) JOIN quoted_rates USING (recency)
