WITH counted AS (
    SELECT key, coalesce(size, 0) AS size, count(*) AS n
    FROM object_reads
    WHERE ts >= TIMESTAMP '2025-07-03'
    GROUP BY ALL
),
heads AS (
    SELECT count(*) OVER head AS objects, sum(n) OVER head AS served, sum(size) OVER head AS bytes,
           sum(n) OVER () AS total
    FROM counted
    WINDOW head AS (ORDER BY n DESC, size, key)
)
SELECT target_percent, min(objects) AS object_count, min(served)::BIGINT AS read_count,
       min(bytes)::BIGINT AS total_bytes
FROM heads, unnest([10, 25, 50, 75, 90, 95, 99, 100]) AS targets (target_percent)
WHERE served * 100 >= total * target_percent
GROUP BY target_percent
