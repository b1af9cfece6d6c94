SELECT dataset, regexp_replace(value, '[0-9]', '9', 'g') AS shape, count(*) AS row_count,
       count(*) - count(instant) AS unreadable_count,
       min(landed_on) AS first_landed_on, max(landed_on) AS last_landed_on
FROM raw_cells LEFT JOIN raw_instants ON value = text
WHERE column_name IN ('txn_time', 'click_time') AND value IS NOT NULL
GROUP BY ALL
