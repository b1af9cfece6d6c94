SELECT dataset, position, column_name, data_type, count(*) - count(value) AS null_count, count(*) AS row_count,
       duplicate_count
FROM raw_cells JOIN raw_duplicates USING (dataset) GROUP BY ALL
