SELECT currency, rate, response_id, fetched_at FROM quoted_rates QUALIFY recency = max(recency) OVER ()
