SELECT from_page, to_page, count(*) AS weight FROM page_moves GROUP BY ALL
