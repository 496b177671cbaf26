WITH lags AS (
    SELECT ts::DATE AS request_date, log_file,
           regexp_extract(log_file, '(\d{4}-\d\d-\d\d-([01]\d|2[0-3])-[0-5]\d-[0-5]\d)-[A-Za-z0-9]+$', 1) AS stamp,
           date_diff('second', ts, CASE WHEN stamp NOT LIKE '0000%' THEN try_strptime(stamp, '%Y-%m-%d-%H-%M-%S') END)
               AS seconds
    FROM requests
    WHERE ts IS NOT NULL
)
SELECT request_date, count(*) AS record_count, count(DISTINCT log_file) AS file_count,
       count(*) - count(seconds) AS unknown_lag_count, count(*) FILTER (seconds > 86400) AS late_count,
       list_sort(list(seconds) FILTER (seconds IS NOT NULL))[(count(seconds) + 1) // 2] AS median_lag_s,
       max(seconds) AS max_lag_s
FROM lags
GROUP BY request_date
