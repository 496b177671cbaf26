WITH stored AS (
    SELECT bucket, key, bytes AS size FROM newest_listing
    WHERE live AND bucket IS NOT NULL AND key <> '' AND modified IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY modified DESC, bytes DESC NULLS LAST) = 1
),
numbered AS (
    SELECT bucket, key, size, folder,
           ((sum(size) OVER (PARTITION BY bucket, folder ORDER BY key) - size) // 1048576)::BIGINT AS bundle_no
    FROM stored JOIN key_paths USING (key)
    WHERE size BETWEEN 1 AND 131071
)
SELECT *, (sum(size) OVER (bundle ORDER BY key) - size)::BIGINT AS byte_offset,
       count(*) OVER bundle AS bundle_objects, (sum(size) OVER bundle)::BIGINT AS bundle_bytes
FROM numbered
WINDOW bundle AS (PARTITION BY bucket, folder, bundle_no)
