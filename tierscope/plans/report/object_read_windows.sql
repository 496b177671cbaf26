WITH per_window AS (
    SELECT key, window_days, count(*) FILTER (ts >= window_start) AS n
    FROM objects LEFT JOIN reads USING (key), windows
    GROUP BY key, window_days
),
counts AS (SELECT key, list(n ORDER BY window_days) AS n FROM per_window GROUP BY key),
spans AS (SELECT key, count(*) AS read_count, min(ts) AS first_read_ts, max(ts) AS last_read_ts FROM reads GROUP BY key)
SELECT key, size, lastmodified_ts, coalesce(read_count, 0) AS read_count, first_read_ts, last_read_ts,
       n[1] AS op_count_1d, n[2] AS op_count_7d, n[3] AS op_count_14d, n[4] AS op_count_21d,
       n[5] AS op_count_30d, n[6] AS op_count_60d, n[7] AS op_count_90d
FROM objects JOIN counts USING (key) LEFT JOIN spans USING (key)
