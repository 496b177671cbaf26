WITH listed AS (
    SELECT DISTINCT * FROM newest_listing WHERE key IS NOT NULL AND isdeletemarker IN ('true', 'false')
),
replaced AS (
    SELECT key, coalesce(bytes, 0) AS size, coalesce(storage_rate, 0.022) AS rate,
           (SELECT min(later.modified) FROM listed later
            WHERE later.bucket IS NOT DISTINCT FROM old.bucket AND later.key = old.key AND later.modified > old.modified
           ) AS replaced_ts
    FROM listed old LEFT JOIN classes ON listed_as = storageclass
    WHERE islatest = 'false' AND isdeletemarker = 'false'
)
SELECT folder, keep_days, count(*) AS version_count, sum(size)::BIGINT AS total_bytes,
       sum(size / 2 ** 30 * rate) AS saving_dollars
FROM replaced JOIN key_paths USING (key), unnest([7, 30, 90, 365]) AS periods (keep_days)
WHERE replaced_ts + to_days(keep_days) <= TIMESTAMP '2025-10-01'
GROUP BY folder, keep_days
