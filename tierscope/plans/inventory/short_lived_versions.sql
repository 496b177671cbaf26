WITH lives AS (
    SELECT *, (epoch_us(lead(modified) OVER (PARTITION BY key ORDER BY modified)) - epoch_us(modified)) // 86400000000
              AS days
    FROM versions
)
SELECT folder, count(*) AS version_count, sum(size)::BIGINT AS version_bytes,
       count(*) FILTER (days < 30) AS ended_30d_count,
       coalesce(sum(size) FILTER (days < 30), 0)::BIGINT AS ended_30d_bytes,
       count(*) FILTER (days < 90) AS ended_90d_count,
       coalesce(sum(size) FILTER (days < 90), 0)::BIGINT AS ended_90d_bytes,
       count(*) FILTER (days < 180) AS ended_180d_count,
       coalesce(sum(size) FILTER (days < 180), 0)::BIGINT AS ended_180d_bytes
FROM lives JOIN key_paths USING (key)
WHERE holds_data
GROUP BY folder
