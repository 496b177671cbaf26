WITH spans AS (
    SELECT prefix, prefix_level, ts, httpstatus,
           count(*) OVER (PARTITION BY prefix, ts) AS in_second,
           count(*) OVER (PARTITION BY prefix ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING)
               AS in_minute
    FROM key_requests JOIN key_prefixes USING (key)
)
SELECT prefix, prefix_level, count(*) AS request_count, count(*) FILTER (httpstatus = '503') AS throttled_count,
       max(in_second) AS peak_per_second, max(in_minute) AS peak_per_minute,
       first(ts ORDER BY in_minute DESC, ts) AS peak_minute_start
FROM spans
GROUP BY prefix, prefix_level
