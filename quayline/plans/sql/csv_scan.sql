SELECT file_path, dataset, txn_id, user_id, amount, currency, session_id, page_url, device, location, time_text
FROM csv_records
