WITH kinds AS (
    SELECT file_path, position, header, record_count AS row_count, record_count - count(text) AS null_count,
           CASE count(text) WHEN 0 THEN 'empty' WHEN count(whole_number) FILTER (text NOT LIKE '%.%') THEN 'integer'
                WHEN count(number) THEN 'float' ELSE 'text' END AS data_type,
           list((record_no, text, whole_number, number)) FILTER (text IS NOT NULL) AS cells
    FROM csv_verdicts JOIN csv_headers USING (file_path)
    LEFT JOIN (
        FROM csv_fields JOIN (SELECT DISTINCT text, whole_number, number FROM csv_values) USING (text) WHERE record_no > 0
    ) USING (file_path, position)
    WHERE is_readable GROUP BY file_path, position, header, record_count
),
filled_records AS (
    SELECT file_path, list(
        (position, if(data_type = 'text', cell[2], NULL), if(data_type = 'integer', cell[3], NULL),
         if(data_type = 'float', cell[4], NULL)) ORDER BY position
    ) AS content
    FROM (SELECT file_path, position, data_type, unnest(cells) AS cell FROM kinds) GROUP BY file_path, cell[1]
)
SELECT file_path, position, header, data_type, null_count, row_count,
       row_count - coalesce(different, 0) - (row_count > coalesce(filled, 0))::INT AS duplicate_count
FROM kinds
LEFT JOIN (SELECT file_path, count(*) AS filled, count(DISTINCT content) AS different FROM filled_records GROUP BY ALL)
    USING (file_path)
