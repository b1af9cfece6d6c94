SELECT DISTINCT txn_id, user_id, amount, currency, event_time AS txn_time,
       amount / coalesce(rate, 1) AS amount_in_usd, DATE '2025-10-13' AS ingest_date
FROM csv_records LEFT JOIN current_rates USING (currency) WHERE dataset = 'transactions'
