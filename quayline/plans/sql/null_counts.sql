SELECT dataset, column_name, count(*) - count(value) AS null_count FROM raw_cells GROUP BY ALL
