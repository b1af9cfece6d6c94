SELECT file_format, file_path,
       CASE WHEN landed_on IS NULL THEN 'missing' WHEN times IS NULL THEN 'unannounced'
            WHEN size_bytes = 0 THEN 'empty' ELSE 'ok' END AS status,
       size_bytes, due_on, (landed_on - due_on)::INT AS days_late
FROM (SELECT file_format, file_path, min(due_on) AS due_on, count(*) AS times FROM input_manifest GROUP BY ALL)
FULL JOIN (
    SELECT 'csv' AS file_format, file_path, landed_on, octet_length(content) AS size_bytes FROM csv_files
    UNION ALL
    SELECT 'xlsb', file_path, landed_on, octet_length(content) FROM workbook_files
) USING (file_format, file_path)
