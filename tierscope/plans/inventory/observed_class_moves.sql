WITH sightings AS (
    SELECT bucket, key, versionid, modified, delivery_date, min(storageclass) AS storageclass, max(bytes) AS size
    FROM listing
    WHERE key IS NOT NULL AND modified IS NOT NULL AND isdeletemarker = 'false'
      AND storageclass IN (SELECT listed_as FROM classes UNION VALUES ('INTELLIGENT_TIERING'), ('ONEZONE_IA'))
    GROUP BY bucket, key, versionid, modified, delivery_date
),
moves AS (
    SELECT *,
           lag(storageclass) OVER (PARTITION BY bucket, key, versionid, modified ORDER BY delivery_date) AS from_class
    FROM sightings
    QUALIFY from_class <> storageclass
)
SELECT folder, from_class, storageclass AS to_class, count(*) AS move_count,
       coalesce(sum(size), 0)::BIGINT AS moved_bytes,
       min(delivery_date - modified::DATE)::INT AS min_age_days,
       max(delivery_date - modified::DATE)::INT AS max_age_days
FROM moves JOIN key_paths USING (key)
GROUP BY folder, from_class, to_class
