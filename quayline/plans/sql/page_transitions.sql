SELECT from_page, to_page, count(*) AS move_count, count(DISTINCT session_id) AS session_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM page_moves GROUP BY from_page, to_page
