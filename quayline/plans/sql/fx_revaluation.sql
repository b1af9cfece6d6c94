SELECT landed_on AS ingest_date, currency, count(*) AS txn_count, booked.rate AS booked_rate,
       newest.rate AS current_rate, sum(amount) / booked.rate AS booked_usd, sum(amount) / newest.rate AS current_usd,
       if(booked.rate = newest.rate, 0, current_usd - booked_usd) AS gain_usd
FROM cleaned_transactions JOIN responses_by_day USING (landed_on)
JOIN quoted_rates booked USING (response_id, currency) JOIN current_rates newest USING (currency)
WHERE amount IS NOT NULL GROUP BY landed_on, currency, booked.rate, newest.rate
