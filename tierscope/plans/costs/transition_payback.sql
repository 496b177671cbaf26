WITH stored AS (
    SELECT bucket, key, bytes AS size, coalesce(listed_as, 'STANDARD') AS listed_as
    FROM newest_listing LEFT JOIN tariffs ON listed_as = storageclass
    WHERE live AND bucket IS NOT NULL AND modified IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bucket, key ORDER BY modified DESC, bytes DESC NULLS LAST, tariffs.listed_as DESC NULLS LAST) = 1
),
read_counts AS (
    SELECT bucket, key, count(*) AS read_count FROM real_requests
    WHERE key <> '' AND operation ILIKE '%get%' AND ts >= TIMESTAMP '2025-09-01' AND ts < TIMESTAMP '2025-10-01'
    GROUP BY bucket, key
),
costs AS (
    SELECT bucket, key, size, storage_class, tariffs.listed_as = stored.listed_as AS is_current,
           storage_rate, move_rate, min_days,
           greatest(size, min_bytes) / 2 ** 30 * storage_rate AS storage,
           size / 2 ** 30 * retrieval_rate + 1 / 1e4 * (restore_rate + request_rate) AS one_read
    FROM stored, tariffs
    WHERE size IS NOT NULL
),
moves AS (
    SELECT key, today.size, today.storage, cold.storage_class, cold.move_rate, cold.min_days,
           (today.storage_rate > cold.storage_rate)::INT AS moving,
           today.storage - cold.storage AS saved, cold.one_read - today.one_read AS dearer,
           coalesce(read_count, 0) AS read_count
    FROM costs today JOIN costs cold USING (bucket, key) LEFT JOIN read_counts USING (bucket, key)
    WHERE today.is_current AND cold.storage_class IN (SELECT storage_class FROM classes WHERE class_order > 1)
)
SELECT prefix, prefix_level, sum(storage) AS current_dollars, storage_class, sum(moving)::BIGINT AS moving_objects,
       moving_objects / 1e4 * move_rate AS move_dollars, sum(moving * saved) AS storage_saving_dollars,
       storage_saving_dollars - sum(moving * dearer * read_count) AS monthly_saving_dollars,
       CASE WHEN monthly_saving_dollars > 0 THEN move_dollars / monthly_saving_dollars * 30 END AS payback_days,
       min_days AS min_stay_days,
       CASE WHEN storage_saving_dollars > 0 AND sum(moving * dearer) > 0
            THEN storage_saving_dollars / sum(moving * dearer) END AS break_even_scans
FROM moves JOIN key_prefixes USING (key)
GROUP BY prefix, prefix_level, storage_class, move_rate, min_days
HAVING sum(size) / 2 ** 30 * 0.022::DOUBLE >= 10
