WITH owners AS (
    SELECT key, first(team ORDER BY prefix_level DESC, assigned_on DESC NULLS LAST, entry_id DESC) AS team
    FROM key_prefixes JOIN prefix_owners USING (prefix)
    WHERE team IS NOT NULL
    GROUP BY key
)
SELECT coalesce(team, '(unowned)') AS team, count(*) AS object_count, coalesce(sum(size), 0)::BIGINT AS total_bytes,
       total_bytes / 2 ** 30 * 0.022 AS storage_dollars,
       sum(read_count)::BIGINT AS read_count_30d, sum(read_bytes)::BIGINT AS read_bytes_30d
FROM object_months LEFT JOIN owners USING (key)
GROUP BY 1
