SELECT key, size, lastmodified_ts FROM objects
