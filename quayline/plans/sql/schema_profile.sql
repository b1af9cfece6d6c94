SELECT dataset, position, column_name, data_type, count(value) AS value_count,
       count(value) FILTER (
           data_type <> 'string' OR regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
       ) AS number_count,
       count(instant) AS time_count
FROM raw_cells LEFT JOIN raw_instants ON value = text GROUP BY ALL
