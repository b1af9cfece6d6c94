SELECT *, first(value) OVER alike AS usual_value, first(row_count) OVER alike AS usual_count
FROM (
    SELECT dataset, column_name, value, count(*) AS row_count FROM raw_cells
    WHERE column_name IN ('currency', 'device', 'location') AND value IS NOT NULL GROUP BY ALL
)
WINDOW alike AS (
    PARTITION BY dataset, column_name, lower(regexp_replace(value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
    ORDER BY row_count DESC, value
)
QUALIFY value <> usual_value
