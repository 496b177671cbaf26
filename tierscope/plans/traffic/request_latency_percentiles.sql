SELECT operation, size_band, m AS request_count, times[(50 * m + 99) // 100] AS p50_ms,
       times[(95 * m + 99) // 100] AS p95_ms, times[(99 * m + 99) // 100] AS p99_ms, times[m] AS max_ms
FROM (
    SELECT operation,
           CASE WHEN objectsize IS NULL THEN 'unknown' WHEN objectsize < 2 ** 17 THEN 'small'
                WHEN objectsize < 2 ** 27 THEN 'medium' WHEN objectsize < 2 ** 32 THEN 'large'
                ELSE 'huge' END AS size_band,
           count(*) AS m, list_sort(list(TRY_CAST(totaltime AS BIGINT))) AS times
    FROM access_log
    WHERE operation IS NOT NULL AND httpstatus IN ('200', '206') AND regexp_full_match(totaltime, '[0-9]{1,18}')
    GROUP BY ALL
)
