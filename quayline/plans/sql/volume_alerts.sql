SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN baseline IS NULL THEN 'no_baseline'
               WHEN row_count < 0.5 * baseline THEN 'low' WHEN row_count > 1.5 * baseline THEN 'high'
               ELSE 'ok' END AS status
FROM (
    SELECT dataset, ingest_date AS landed_on, coalesce(raw_rows, 0) AS row_count,
           if(count(*) OVER week = 7, median(coalesce(raw_rows, 0)) OVER week, NULL)::BIGINT AS baseline
    FROM (
        SELECT unnest(['transactions', 'clickstream']) AS dataset, day::DATE AS ingest_date
        FROM (SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY)) AS day FROM daily_counts)
    ) LEFT JOIN daily_counts USING (dataset, ingest_date)
    WINDOW week AS (PARTITION BY dataset ORDER BY ingest_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
