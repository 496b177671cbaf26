SELECT prefix, prefix_level, count(*) AS object_count, count(*) FILTER (size < 131072) AS small_count,
       sum(size)::BIGINT AS total_bytes, sum(greatest(size, 131072))::BIGINT AS billed_bytes,
       total_bytes / 2 ** 30 * 0.022 AS standard_dollars, billed_bytes / 2 ** 30 * 0.0128 AS standard_ia_dollars
FROM objects JOIN key_prefixes USING (key)
WHERE size IS NOT NULL
GROUP BY prefix, prefix_level
HAVING small_count > 0
