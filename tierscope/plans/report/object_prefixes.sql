SELECT key, prefix_level, prefix, segment_count, size
FROM objects JOIN key_prefixes USING (key) JOIN key_paths USING (key)
