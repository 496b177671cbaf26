WITH owned AS (SELECT key FROM key_prefixes JOIN prefix_owners USING (prefix) WHERE team IS NOT NULL),
unowned AS (
    SELECT prefix, prefix_level, parent, count(*) AS object_count, coalesce(sum(size), 0)::BIGINT AS total_bytes,
           max(lastmodified_ts) AS last_written_ts
    FROM objects JOIN key_prefixes USING (key)
    GROUP BY prefix, prefix_level, parent
    HAVING NOT bool_or(key IN (FROM owned))
)
SELECT * EXCLUDE (parent), total_bytes / 2 ** 30 * 0.022 AS storage_dollars
FROM unowned
WHERE prefix_level = 1 OR parent NOT IN (SELECT prefix FROM unowned)
