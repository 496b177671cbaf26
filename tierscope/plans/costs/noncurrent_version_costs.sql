SELECT prefix, prefix_level,
       coalesce(sum(bytes) FILTER (live), 0)::BIGINT AS current_bytes,
       count(*) FILTER (noncurrent) AS noncurrent_count,
       coalesce(sum(bytes) FILTER (noncurrent), 0)::BIGINT AS noncurrent_bytes,
       count(*) FILTER (isdeletemarker = 'true') AS marker_count,
       noncurrent_bytes / 2 ** 30 * 0.022 AS noncurrent_dollars
FROM (SELECT DISTINCT *, islatest = 'false' AND isdeletemarker = 'false' AS noncurrent FROM newest_listing)
JOIN key_prefixes USING (key)
GROUP BY prefix, prefix_level
HAVING noncurrent_count + marker_count > 0
