SELECT dataset, layout, count(*) AS file_count, sum(record_count)::BIGINT AS record_count,
       min(landed_on) AS first_landed_on, max(landed_on) AS last_landed_on,
       list_sort(list_distinct([name FOR name IN layout IF NOT list_contains(wanted, name)])) AS added,
       list_sort([name FOR name IN wanted IF NOT list_contains(layout, name)]) AS lacking
FROM csv_verdicts WHERE is_readable AND wanted IS NOT NULL GROUP BY dataset, layout, wanted
