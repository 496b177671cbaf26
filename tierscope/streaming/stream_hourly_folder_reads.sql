SELECT folder, date_trunc('hour', ts) AS hour_start,
       count(*) AS read_count, coalesce(sum(size), 0)::BIGINT AS read_bytes
FROM object_reads JOIN key_paths USING (key)
WHERE ts IS NOT NULL
GROUP BY ALL
