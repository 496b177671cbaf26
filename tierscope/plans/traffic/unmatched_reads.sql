SELECT key,
       CASE WHEN key = '-' THEN 'bucket_operation'
            WHEN key IN (SELECT key FROM object_inventory) THEN 'not_live'
            WHEN bool_and(httpstatus IS NOT DISTINCT FROM '404') THEN 'missing'
            ELSE 'unlisted' END AS reason,
       count(*) AS read_count, coalesce(sum(bytessent), 0)::BIGINT AS sent_bytes, max(ts) AS last_read_ts
FROM reads
WHERE key NOT IN (SELECT key FROM objects)
GROUP BY key
