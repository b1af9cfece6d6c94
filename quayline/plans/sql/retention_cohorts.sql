WITH activity AS (
    SELECT user_id, date_trunc('week', instant)::DATE AS week, pays
    FROM (
        SELECT user_id, txn_time AS instant, amount > 0 AS pays FROM cleaned_transactions
        UNION ALL
        SELECT user_id, click_time, false FROM cleaned_clicks
    )
    WHERE user_id IS NOT NULL AND instant IS NOT NULL
),
members AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM activity GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) FILTER (pays) AS paying_users,
       active_users / cohort_size AS retention
FROM activity JOIN members USING (user_id) GROUP BY cohort_week, weeks_since, cohort_size
