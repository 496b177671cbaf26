WITH known AS (FROM real_requests WHERE ts IS NOT NULL AND key NOT IN ('', '-')),
restores AS (SELECT bucket, key, ts FROM known WHERE operation = 'REST.POST.RESTORE' AND httpstatus IN ('200', '202')),
uses AS (
    SELECT bucket, key, ts FROM known
    WHERE httpstatus IN ('200', '206') AND (operation ILIKE '%.GET.OBJECT' OR operation ILIKE '%.COPY.OBJECT_GET')
),
outcomes AS (
    SELECT bucket, key, true AS is_restore,
           ts <= TIMESTAMP '2025-09-24' AND NOT EXISTS (
               FROM uses u
               WHERE u.bucket IS NOT DISTINCT FROM r.bucket AND u.key = r.key
                 AND u.ts BETWEEN r.ts AND r.ts + INTERVAL 7 DAY) AS in_vain
    FROM (SELECT bucket, key, min(ts) AS ts FROM restores GROUP BY bucket, key, ts::DATE) r
    UNION ALL
    SELECT bucket, key, false, NOT EXISTS (
        FROM restores r WHERE r.bucket IS NOT DISTINCT FROM refused.bucket AND r.key = refused.key AND r.ts >= refused.ts)
    FROM known refused
    WHERE errorcode = 'InvalidObjectState'
)
SELECT folder, count(*) FILTER (is_restore) AS restore_count,
       count(*) FILTER (is_restore AND in_vain) AS unused_restores,
       count(*) FILTER (NOT is_restore) AS refused_reads,
       count(DISTINCT (bucket, key)) FILTER (NOT is_restore AND in_vain) AS stranded_keys
FROM outcomes JOIN key_paths USING (key)
GROUP BY folder
