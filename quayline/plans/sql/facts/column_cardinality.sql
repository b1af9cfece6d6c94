SELECT dataset, column_name, count(value) AS value_count, count(DISTINCT value) AS distinct_count
FROM raw_cells GROUP BY ALL
