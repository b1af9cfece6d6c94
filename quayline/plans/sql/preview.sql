SELECT row_number() OVER (ORDER BY click_time, user_id, session_id, page_url, device, location)::INT AS row_no,
       user_id, session_id, page_url, click_time, device, location
FROM cleaned_clicks QUALIFY row_no <= 5
