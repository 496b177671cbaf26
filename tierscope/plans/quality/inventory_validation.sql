SELECT delivery_date,
       CASE WHEN key IS NULL OR key = '' THEN 'no_key'
            WHEN (islatest IN ('true', 'false') AND isdeletemarker IN ('true', 'false')) IS NOT TRUE THEN 'bad_flag'
            WHEN modified IS NULL THEN 'bad_time'
            WHEN isdeletemarker = 'false' AND bytes IS NULL THEN 'bad_size'
            ELSE 'ok' END AS verdict,
       count(*) AS row_count,
       count(*)
       - count(DISTINCT (bucket, key, versionid, islatest, isdeletemarker, size, lastmodifieddate, storageclass))
           AS repeated_rows
FROM listing
GROUP BY ALL
