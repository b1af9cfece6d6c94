SELECT 'csv' AS file_format, file_path, status, if(is_readable, record_count, NULL) AS record_count FROM csv_verdicts
