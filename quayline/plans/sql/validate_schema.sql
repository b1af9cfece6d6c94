WITH checked AS (SELECT * FROM csv_verdicts WHERE has_usable_headers AND wanted IS NOT NULL)
SELECT file_path, column_name, 'type' AS issue, expected, count(*) AS bad_values, min(text) AS example
FROM checked JOIN documented_columns USING (dataset) JOIN csv_values USING (file_path, column_name)
LEFT JOIN csv_instants USING (text)
WHERE CASE expected WHEN 'bigint' THEN whole_number IS NULL WHEN 'double' THEN number IS NULL
           WHEN 'timestamp' THEN instant IS NULL END
GROUP BY ALL
UNION ALL
SELECT file_path, column_name, 'missing', expected, NULL, NULL
FROM checked JOIN documented_columns USING (dataset) WHERE NOT list_contains(layout, column_name)
UNION ALL
SELECT file_path, column_name, 'extra', NULL, NULL, NULL
FROM checked JOIN csv_headers USING (file_path) WHERE NOT list_contains(wanted, column_name)
