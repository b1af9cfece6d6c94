SELECT dataset, duplicate_count FROM raw_duplicates
