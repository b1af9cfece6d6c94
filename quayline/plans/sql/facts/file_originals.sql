SELECT file_path, if(content = '', NULL, nullif(first(file_path) OVER same, file_path)) AS copy_of
FROM (SELECT 'csv' AS file_format, * FROM csv_files UNION ALL SELECT 'xlsb', * FROM workbook_files)
WINDOW same AS (PARTITION BY file_format, dataset, content ORDER BY landed_on, file_path)
