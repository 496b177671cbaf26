WITH object_days AS (
    SELECT key, size, lastmodified_ts, midnight
    FROM objects, generate_series(TIMESTAMP '2025-09-01', TIMESTAMP '2025-09-30', INTERVAL 1 DAY) AS days (midnight)
    WHERE size IS NOT NULL AND lastmodified_ts < midnight
),
tiers AS (
    SELECT d.key, d.size, greatest(d.lastmodified_ts, r.ts) AS idle_since,
           CASE WHEN idle_since + INTERVAL 90 DAY <= midnight THEN 'glacier_instant_retrieval'
                WHEN idle_since + INTERVAL 30 DAY <= midnight THEN 'standard_ia'
                ELSE 'standard' END AS storage_class
    FROM object_days d ASOF LEFT JOIN reads r ON r.key = d.key AND r.ts < d.midnight
)
SELECT folder, storage_class, count(*) AS object_days, sum(size) / 2 ** 30 AS gib_days,
       gib_days * storage_rate / 30 AS dollars
FROM tiers JOIN key_paths USING (key) JOIN classes USING (storage_class)
GROUP BY folder, storage_class, storage_rate
