SELECT ts AS log_ts, operation, key FROM reads
