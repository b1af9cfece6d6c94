SELECT dataset, ingest_date, stage, if(status = 'ok', n, NULL) AS row_count, status,
       if(status = 'failed', message, NULL) AS error
FROM (
    SELECT dataset, ingest_date, unnest(['read', 'utc', 'deduplicated', 'published']) AS stage,
           unnest([raw_rows, raw_rows, cleaned_rows, cleaned_rows]) AS n,
           unnest(CASE WHEN unreadable_times > 0 THEN ['ok', 'failed', 'skipped', 'skipped']
                       WHEN dataset = 'transactions' AND NOT EXISTS (FROM current_rates) THEN ['ok', 'ok', 'ok', 'failed']
                       ELSE ['ok', 'ok', 'ok', 'ok'] END) AS status,
           unnest([NULL, 'Unreadable time text in ' || unreadable_times || ' rows', NULL, 'No rate response is ok'])
               AS message
    FROM daily_counts
)
