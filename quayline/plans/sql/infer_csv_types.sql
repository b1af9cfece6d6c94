SELECT file_path, dataset, column_name, value_count, ['empty', 'bigint', 'double', 'string'][width] AS file_type,
       ['empty', 'bigint', 'double', 'string'][max(width) OVER (PARTITION BY dataset, column_name)] AS dataset_type
FROM (
    SELECT file_path, dataset, column_name, count(text) AS value_count,
           CASE count(text) WHEN 0 THEN 1 WHEN count(whole_number) FILTER (text NOT LIKE '%.%') THEN 2
                WHEN count(number) THEN 3 ELSE 4 END AS width
    FROM csv_verdicts JOIN csv_headers USING (file_path) LEFT JOIN csv_values USING (file_path, column_name)
    WHERE has_usable_headers GROUP BY ALL
)
