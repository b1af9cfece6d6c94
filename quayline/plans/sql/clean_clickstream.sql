SELECT user_id, session_id, page_url, click_time, device, location FROM cleaned_clicks
