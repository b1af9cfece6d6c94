SELECT click_date, ['device_location', 'device', 'location', 'day'][grouping(device, location) + 1] AS grain,
       device, location, count(*) AS click_count, count(DISTINCT session_id) AS session_count,
       count(DISTINCT user_id) AS user_count
FROM (SELECT *, click_time::DATE AS click_date FROM cleaned_clicks WHERE click_time IS NOT NULL)
GROUP BY click_date, CUBE (device, location)
