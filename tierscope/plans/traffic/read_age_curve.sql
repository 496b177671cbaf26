SELECT top_prefix, (epoch_us(ts) - epoch_us(lastmodified_ts)) // 86400000000 AS age_days,
       count(*) AS read_count, coalesce(sum(size), 0)::BIGINT AS read_bytes,
       sum(read_count) OVER (PARTITION BY top_prefix ORDER BY age_days DESC)
           / sum(read_count) OVER (PARTITION BY top_prefix) AS share_at_or_older
FROM object_reads JOIN key_paths USING (key)
WHERE ts >= lastmodified_ts
GROUP BY top_prefix, age_days
