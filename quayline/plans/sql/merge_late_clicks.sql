SELECT click_time::DATE AS click_date, count(*) AS click_count,
       count(*) FILTER (landed_on > click_time::DATE) AS late_count, max(landed_on) AS last_added_on
FROM cleaned_clicks WHERE click_time IS NOT NULL GROUP BY ALL
