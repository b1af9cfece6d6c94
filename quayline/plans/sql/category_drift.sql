WITH counts AS (
    SELECT dataset, column_name, landed_on, value, count(*) AS n FROM raw_cells
    WHERE column_name IN ('currency', 'device', 'location') GROUP BY ALL
),
compared AS (
    SELECT dataset, column_name, d.landed_on, value,
           sum(if(c.landed_on = d.landed_on, n, 0)) AS today, sum(if(c.landed_on < d.landed_on, n, 0)) AS earlier
    FROM (SELECT DISTINCT dataset, landed_on FROM counts) d JOIN counts c USING (dataset)
    WHERE d.landed_on - c.landed_on BETWEEN 0 AND 7
    GROUP BY ALL
),
changes AS (
    SELECT *, (sum(today) OVER delivery)::BIGINT AS row_count, (sum(earlier) OVER delivery)::BIGINT AS baseline_rows,
           abs(today / row_count - earlier / baseline_rows) AS change
    FROM compared WINDOW delivery AS (PARTITION BY dataset, column_name, landed_on)
)
SELECT dataset, column_name, landed_on, row_count, baseline_rows, sum(change) / 2 AS distance,
       first(value ORDER BY change DESC, value NULLS FIRST) AS top_mover
FROM changes WHERE baseline_rows > 0 GROUP BY ALL
