SELECT prefix, prefix_level,
       (row_number() OVER (PARTITION BY prefix ORDER BY read_bytes DESC, read_count DESC, key))::INT AS position,
       key, read_count, read_bytes, read_bytes / nullif(sum(read_bytes) OVER (PARTITION BY prefix), 0) AS byte_share
FROM object_months JOIN key_prefixes USING (key)
WHERE read_count > 0
QUALIFY position <= 5
