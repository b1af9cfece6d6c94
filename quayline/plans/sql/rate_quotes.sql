SELECT response_id, g.fetched_at, currency, rate,
       rate / lag(rate IGNORE NULLS) OVER (PARTITION BY currency ORDER BY g.recency) AS ratio
FROM (SELECT *, unnest(['INR', 'EUR', 'GBP', 'JPY']) AS currency FROM good_responses) g
LEFT JOIN quoted_rates USING (response_id, currency)
