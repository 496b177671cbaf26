SELECT prefix, prefix_level, object_count, coalesce(inv_total_bytes, 0) AS total_bytes,
       total_bytes / 2 ** 30 * 0.022 AS standard_dollars
FROM prefix_sizes
