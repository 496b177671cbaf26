WITH shown AS (
    SELECT key, (coalesce(bucket, ''), key, coalesce(versionid, '')) AS slot, modified, delivery_date,
           coalesce(max(bytes), 0) AS size, min(listed_as) AS shown_as
    FROM listing LEFT JOIN tariffs ON listed_as = storageclass
    WHERE key IS NOT NULL AND isdeletemarker = 'false'
    GROUP BY key, slot, modified, delivery_date
),
sightings AS (
    SELECT *, coalesce(arg_max(shown_as, delivery_date) OVER (PARTITION BY slot, modified ORDER BY delivery_date),
                       arg_min(shown_as, delivery_date) OVER (PARTITION BY slot, modified), 'STANDARD') AS listed_as
    FROM shown
),
arrivals AS (
    SELECT *, lag(listed_as) OVER (PARTITION BY slot, modified ORDER BY delivery_date) AS came_from,
           first(next_date) OVER (PARTITION BY slot, modified ORDER BY delivery_date DESC) AS removed_on
    FROM sightings JOIN deliveries USING (delivery_date)
    QUALIFY came_from IS DISTINCT FROM listed_as
),
buckets AS (SELECT bucket, count(*) FILTER (versionid <> '') > 0 AS has_versions FROM listing GROUP BY bucket),
logged AS (
    SELECT key, ts AS modified,
           (coalesce(bucket, ''), key,
            CASE WHEN NOT coalesce(has_versions, versionid NOT IN ('', '-'), false) THEN ''
                 WHEN versionid NOT IN ('', '-') THEN versionid ELSE ts::VARCHAR END) AS slot,
           max(greatest(objectsize, 0)) FILTER (operation <> 'REST.DELETE.OBJECT') AS size
    FROM real_requests LEFT JOIN buckets USING (bucket)
    WHERE key NOT IN ('', '-') AND regexp_full_match(httpstatus, '2\d\d')
      AND operation IN ('REST.PUT.OBJECT', 'REST.COPY.OBJECT', 'REST.POST.UPLOAD', 'REST.DELETE.OBJECT')
      AND ts < TIMESTAMP '2025-10-01' AND ts >= ALL (SELECT delivery_date::TIMESTAMP FROM deliveries)
    GROUP BY ALL
),
uncut AS (
    SELECT key, slot, modified, size, listed_as, came_from,
           CASE WHEN came_from IS NULL THEN least(modified, delivery_date) ELSE delivery_date END::TIMESTAMP AS began,
           coalesce(lead(delivery_date) OVER (PARTITION BY slot, modified ORDER BY delivery_date), removed_on)::TIMESTAMP
               AS unlisted
    FROM arrivals
    UNION ALL BY NAME
    SELECT *, 'STANDARD' AS listed_as, modified AS began FROM logged
),
replaced AS (
    SELECT *, (SELECT min(later.modified) FROM uncut later WHERE later.slot = uncut.slot AND later.modified > uncut.modified)
        AS next_change
    FROM uncut
),
stays AS (
    SELECT *, greatest(size, min_bytes) / 2 ** 30 * storage_rate / 30 AS daily, least(unlisted, next_change) AS ended
    FROM replaced JOIN tariffs USING (listed_as)
    WHERE size IS NOT NULL AND (next_change IS NULL OR began < next_change)
),
billable AS (
    SELECT bucket, coalesce(nullif(key, ''), '-') AS key, upper(coalesce(operation, '-')) AS op,
           httpstatus, bytessent, outbound_bytes,
           (SELECT coalesce(max(delivery_date) FILTER (delivery_date <= ts), min(delivery_date)) FROM deliveries)
               AS delivery_date
    FROM billable_requests
),
met AS (
    SELECT bucket, key, delivery_date, bytes, listed_as AS met_class
    FROM listing LEFT JOIN tariffs ON listed_as = storageclass
    WHERE live
    QUALIFY row_number() OVER (
        PARTITION BY bucket, key, delivery_date
        ORDER BY modified DESC NULLS LAST, bytes DESC NULLS LAST, listed_as DESC NULLS LAST) = 1
),
charges AS (
    SELECT key,
           daily * greatest(floor(epoch(least(ended, '2025-10-01') - greatest(began, '2025-09-01'))), 0)
               / 86400 AS storage,
           CASE WHEN came_from IS NOT NULL AND strftime(began, '%Y-%m') = '2025-09'
                THEN move_rate / 1e4 END AS transition,
           CASE WHEN strftime(ended, '%Y-%m') = '2025-09'
                THEN daily * greatest(min_days - floor(epoch(ended - began)) / 86400, 0) END AS early_deletion
    FROM stays
    UNION ALL BY NAME
    SELECT key,
           CASE WHEN op LIKE '%.DELETE.%' OR op LIKE '%.COPY.OBJECT_GET' THEN 0
                WHEN op SIMILAR TO '.*\.((PUT|POST|COPY)\..*|GET\.BUCKET)' THEN write_rate
                ELSE coalesce(nullif(request_rate, 0), 0.004) END / 1e4 AS request,
           CASE WHEN NOT regexp_full_match(coalesce(httpstatus, ''), '2\d\d') THEN 0
                WHEN restore_rate > 0 AND op LIKE '%.POST.RESTORE'
                    THEN coalesce(bytes, 0) / 2 ** 30 * retrieval_rate + restore_rate / 1e4
                WHEN restore_rate = 0 AND op LIKE '%.GET.OBJECT' THEN bytessent / 2 ** 30 * retrieval_rate
                WHEN restore_rate = 0 AND op LIKE '%.COPY.OBJECT_GET' THEN bytes / 2 ** 30 * retrieval_rate
           END AS retrieval,
           outbound_bytes / 2 ** 30 * (FROM transfer_rate) AS transfer
    FROM billable LEFT JOIN met USING (bucket, key, delivery_date)
         JOIN tariffs ON listed_as = coalesce(met_class, 'STANDARD')
),
bill AS (
    SELECT prefix, prefix_level,
           coalesce(sum(COLUMNS('^(storage|request|retrieval|transition|early_deletion|transfer)$')), 0) AS '\1_dollars'
    FROM charges JOIN key_prefixes USING (key)
    GROUP BY prefix, prefix_level
)
SELECT prefix, prefix_level, storage_dollars, request_dollars, retrieval_dollars, transition_dollars,
       early_deletion_dollars, transfer_dollars, list_sum([*COLUMNS('_dollars$')]) AS total_dollars
FROM bill
WHERE total_dollars > 0
