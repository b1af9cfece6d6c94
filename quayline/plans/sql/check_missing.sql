SELECT user_id, session_id, page_url, click_time, device, location,
       list_filter([
           if(user_id IS NULL, 'user_id', NULL), if(session_id IS NULL, 'session_id', NULL),
           if(page_url IS NULL, 'page_url', NULL), if(click_time IS NULL, 'click_time', NULL),
           if(device IS NULL, 'device', NULL), if(location IS NULL, 'location', NULL)
       ], lambda name: name IS NOT NULL) AS missing_columns
FROM cleaned_clicks WHERE user_id || session_id || page_url || click_time || device || location IS NULL
