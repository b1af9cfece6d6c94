SELECT dataset, column_name, value, count(*) AS value_rows,
       sum(count(*)) OVER (PARTITION BY dataset, column_name)::BIGINT AS table_rows
FROM raw_cells WHERE column_name NOT IN ('txn_id', 'amount', 'txn_time', 'click_time')
GROUP BY dataset, column_name, value
