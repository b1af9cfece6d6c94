SELECT dataset, landed_on, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(value) FILTER (
           column_name IN ('txn_time', 'click_time') AND instant IS NULL OR column_name = 'currency' AND rate IS NULL
       ) AS invalid_count,
       count(DISTINCT value) AS distinct_count
FROM raw_cells LEFT JOIN raw_instants ON value = text LEFT JOIN current_rates ON value = currency
GROUP BY ALL
