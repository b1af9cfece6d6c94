SELECT session_id, min(click_time) AS started_at, max(click_time) AS ended_at, count(*) AS click_count,
       count(DISTINCT page) AS page_count, count(DISTINCT user_id) AS user_count,
       first(page ORDER BY click_time, page_url) FILTER (page IS NOT NULL) AS entry_page,
       last(page ORDER BY click_time, page_url) FILTER (page IS NOT NULL) AS exit_page
FROM cleaned_clicks WHERE session_id IS NOT NULL AND click_time IS NOT NULL GROUP BY ALL
