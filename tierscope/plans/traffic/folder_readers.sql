SELECT folder, reader AS requester, count(*) AS read_count, count(DISTINCT key) AS object_count,
       coalesce(sum(size), 0)::BIGINT AS read_bytes, max(ts) AS last_read_ts,
       read_count / sum(read_count) OVER (PARTITION BY folder) AS read_share,
       read_bytes / 2 ** 30 * 0.01 + read_count / 1e4 * 0.01 AS standard_ia_dollars
FROM (SELECT *, coalesce(requester, '-') AS reader FROM object_reads) JOIN key_paths USING (key)
WHERE ts >= TIMESTAMP '2025-07-03'
GROUP BY folder, reader
