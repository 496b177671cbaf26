SELECT prefix, prefix_level, window_days, count(*) AS touched_objects, coalesce(sum(size), 0)::BIGINT AS touched_bytes,
       coalesce(inv_total_bytes, 0) AS total_bytes, touched_bytes / nullif(total_bytes, 0) AS touched_share
FROM (SELECT DISTINCT prefix, window_days, key, size FROM prefix_reads JOIN windows ON ts >= window_start)
JOIN prefix_sizes USING (prefix)
GROUP BY prefix, prefix_level, window_days, inv_total_bytes
