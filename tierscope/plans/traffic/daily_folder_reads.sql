WITH grid AS (
    SELECT folder, DATE '2025-07-03' + later::INT AS read_date
    FROM (SELECT DISTINCT folder FROM objects JOIN key_paths USING (key)), range(90) AS days (later)
),
daily AS (
    SELECT folder, ts::DATE AS day, count(*) AS n, sum(size) AS bytes
    FROM object_reads JOIN key_paths USING (key)
    GROUP BY ALL
)
SELECT grid.folder, read_date,
       coalesce(sum(n) FILTER (day = read_date), 0)::BIGINT AS read_count,
       coalesce(sum(bytes) FILTER (day = read_date), 0)::BIGINT AS read_bytes,
       coalesce(sum(n) FILTER (day > read_date - 7), 0)::BIGINT AS read_count_7d,
       coalesce(sum(bytes) FILTER (day > read_date - 7), 0)::BIGINT AS read_bytes_7d,
       coalesce(sum(n), 0)::BIGINT AS read_count_30d,
       coalesce(sum(bytes), 0)::BIGINT AS read_bytes_30d
FROM grid LEFT JOIN daily ON daily.folder = grid.folder AND day BETWEEN read_date - 29 AND read_date
GROUP BY grid.folder, read_date
