WITH batches AS (SELECT * FROM csv_verdicts WHERE has_usable_headers)
SELECT dataset, column_name, count(DISTINCT file_path) AS file_count, row_count, count(text) AS value_count,
       count(DISTINCT text) AS distinct_count
FROM batches JOIN csv_headers USING (file_path) LEFT JOIN csv_values USING (file_path, column_name)
JOIN (SELECT dataset, sum(record_count)::BIGINT AS row_count FROM batches GROUP BY ALL) USING (dataset)
GROUP BY ALL
