-- A user's clicks without a session count as a session of that user alone.
SELECT list(DISTINCT user_id) AS users FROM raw_clickstream WHERE user_id IS NOT NULL
GROUP BY session_id, if(session_id IS NULL, user_id, 0)
