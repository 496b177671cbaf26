WITH copies AS (
    SELECT bucket, key, CASE WHEN modified IS NOT NULL THEN bytes END AS size, modified
    FROM newest_listing
    WHERE live AND bucket IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY modified DESC NULLS LAST, bytes DESC NULLS LAST) = 1
)
SELECT key, count(*) AS bucket_count,
       min(size) AS min_size, first(bucket ORDER BY size, bucket) AS min_bucket,
       max(size) AS max_size, last(bucket ORDER BY size, bucket) AS max_bucket,
       max(modified) AS lastmodified_ts
FROM copies
WHERE size IS NOT NULL
GROUP BY key
HAVING count(DISTINCT size) > 1
