WITH donors AS (
    SELECT session_id, click_time, min(user_id) AS user_id FROM cleaned_clicks
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND click_time IS NOT NULL GROUP BY ALL
)
SELECT c.session_id, page_url, c.click_time, device, location,
       coalesce(earlier.user_id, later.user_id) AS filled_user_id,
       CASE WHEN earlier.user_id IS NOT NULL THEN 'earlier' WHEN later.user_id IS NOT NULL THEN 'later'
            ELSE 'none' END AS filled_from
FROM cleaned_clicks c
ASOF LEFT JOIN donors earlier ON c.session_id = earlier.session_id AND c.click_time >= earlier.click_time
ASOF LEFT JOIN donors later ON c.session_id = later.session_id AND c.click_time < later.click_time
WHERE c.user_id IS NULL
