SELECT user_id, session_id, page_url, click_time, device, location, count(*) AS copies,
       count(DISTINCT [time_text]) AS spellings, count(DISTINCT landed_on) AS deliveries,
       min(landed_on) AS first_landed_on, max(landed_on) AS last_landed_on
FROM typed_clicks GROUP BY ALL HAVING count(*) > 1
