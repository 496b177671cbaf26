WITH cold AS (
    SELECT *
    FROM prefix_sizes JOIN prefix_read_spans USING (prefix)
    WHERE (inv_latest_ts >= TIMESTAMP '2025-07-03' OR latest_log_ts >= TIMESTAMP '2025-07-03') IS NOT TRUE
)
SELECT prefix, prefix_level, object_count, coalesce(inv_total_bytes, 0) AS total_bytes, latest_log_ts AS last_read_ts,
       total_bytes / 2 ** 30 * (0.022 - 0.00128) AS saving_dollars
FROM cold
WHERE prefix_level = 1 OR parent NOT IN (SELECT prefix FROM cold)
