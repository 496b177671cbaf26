SELECT ts AS log_ts, operation, key, size FROM object_reads
