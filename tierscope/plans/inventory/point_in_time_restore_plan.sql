WITH listed AS (
    SELECT bucket, key, modified, isdeletemarker = 'true' AS marker, coalesce(versionid, '') AS id, max(bytes) AS size,
           max(delivery_date) = (SELECT max(delivery_date) FROM deliveries) AS kept
    FROM listing
    WHERE modified IS NOT NULL AND bucket IS NOT NULL AND key <> '' AND isdeletemarker IN ('true', 'false')
    GROUP BY bucket, key, modified, marker, id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY modified, marker, id) AS place FROM listed),
target AS (
    FROM ranked WHERE modified <= TIMESTAMP '2025-08-27 12:00:00' QUALIFY place = max(place) OVER (PARTITION BY bucket, key)
),
latest AS (FROM ranked WHERE kept QUALIFY place = max(place) OVER (PARTITION BY bucket, key))
SELECT bucket, key, CASE WHEN kept THEN 'restore' ELSE 'lost' END AS action, id AS versionid, size
FROM target ANTI JOIN latest USING (bucket, key, place)
WHERE NOT marker
UNION ALL
SELECT bucket, key, 'delete', id, size
FROM latest ANTI JOIN (FROM target WHERE NOT marker) USING (bucket, key)
WHERE NOT marker
