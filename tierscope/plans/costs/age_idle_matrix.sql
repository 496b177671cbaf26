WITH banded AS (
    SELECT key, size, lastmodified_ts, last_read_ts,
           (SELECT min(window_days) FROM windows WHERE lastmodified_ts >= window_start) AS age_days,
           (SELECT min(window_days) FROM windows WHERE last_read_ts >= window_start) AS idle_days
    FROM objects JOIN (SELECT key, last_read_ts FROM object_months) USING (key)
)
SELECT top_prefix,
       CASE WHEN lastmodified_ts IS NULL THEN 'none' ELSE coalesce(age_days || 'd', 'older') END AS age_band,
       CASE WHEN last_read_ts IS NULL THEN 'none' ELSE coalesce(idle_days || 'd', 'older') END AS idle_band,
       count(*) AS object_count, coalesce(sum(size), 0)::BIGINT AS total_bytes
FROM banded JOIN key_paths USING (key)
GROUP BY ALL
