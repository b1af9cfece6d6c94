SELECT file_path, position, header, column_name, count(*) OVER (PARTITION BY file_path, column_name) > 1 AS clashes
FROM csv_headers JOIN csv_verdicts USING (file_path) WHERE is_readable
