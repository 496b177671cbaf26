SELECT folder, count(*) FILTER (holds_data) AS data_reads, count(*) FILTER (NOT holds_data) AS deleted_reads,
       count(*) FILTER (holds_data IS NULL) AS unknown_reads,
       coalesce(sum(size) FILTER (holds_data), 0)::BIGINT AS historic_bytes
FROM (SELECT key, folder, ts FROM key_reads JOIN key_paths USING (key)) r
ASOF LEFT JOIN versions v ON v.key = r.key AND v.modified <= r.ts
GROUP BY folder
