SELECT dataset, ingest_date, file_count, record_count, coalesce(new_rows, 0) AS new_rows
FROM (
    SELECT dataset, landed_on AS ingest_date, count(*) AS file_count, sum(record_count)::BIGINT AS record_count
    FROM csv_verdicts WHERE status = 'accepted' GROUP BY ALL
)
LEFT JOIN (
    SELECT dataset, ingest_date, count(*) AS new_rows
    FROM (
        SELECT dataset, min(landed_on) AS ingest_date FROM csv_records
        GROUP BY dataset, txn_id, user_id, amount, currency, session_id, page_url, device, location, event_time
    )
    GROUP BY ALL
) USING (dataset, ingest_date)
