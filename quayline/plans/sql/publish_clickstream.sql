SELECT DISTINCT user_id, session_id, page_url, event_time AS click_time, device, location,
       DATE '2025-10-13' AS ingest_date
FROM csv_records WHERE dataset = 'clickstream'
