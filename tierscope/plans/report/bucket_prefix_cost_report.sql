WITH bucket_objects AS (
    SELECT bucket, key, CASE WHEN modified IS NOT NULL THEN bytes END AS size
    FROM listing
    WHERE live AND bucket IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY modified DESC NULLS LAST, bytes DESC NULLS LAST) = 1
),
sizes AS (
    SELECT bucket, prefix, prefix_level, sum(size)::BIGINT AS inv_total_bytes,
           inv_total_bytes / 2 ** 30 * 0.022::DOUBLE AS inv_total_dollar_standard
    FROM bucket_objects JOIN key_prefixes USING (key)
    GROUP BY bucket, prefix, prefix_level
),
bucket_reads AS (
    SELECT bucket, prefix, ts, size
    FROM bucket_objects
    JOIN (SELECT bucket_name AS bucket, key, ts FROM reads) USING (bucket, key)
    JOIN key_prefixes USING (key)
),
per_window AS (
    SELECT bucket, prefix, window_days, count(*) FILTER (ts >= window_start) AS n,
           coalesce(sum(size) FILTER (ts >= window_start), 0)::BIGINT AS b
    FROM sizes LEFT JOIN bucket_reads USING (bucket, prefix), windows
    GROUP BY bucket, prefix, window_days
),
series AS (
    SELECT bucket, prefix, list(n ORDER BY window_days) AS n, list(b ORDER BY window_days) AS b
    FROM per_window
    GROUP BY bucket, prefix
)
SELECT sizes.*,
       n[1] AS op_count_1d, b[1] AS op_bytes_1d, n[2] AS op_count_7d, b[2] AS op_bytes_7d,
       n[3] AS op_count_14d, b[3] AS op_bytes_14d, n[4] AS op_count_21d, b[4] AS op_bytes_21d,
       n[5] AS op_count_30d, b[5] AS op_bytes_30d, n[6] AS op_count_60d, b[6] AS op_bytes_60d,
       n[7] AS op_count_90d, b[7] AS op_bytes_90d
FROM sizes JOIN series USING (bucket, prefix)
WHERE inv_total_dollar_standard >= 10
