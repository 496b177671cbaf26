SELECT ts::DATE AS request_date, count(*) AS record_count,
       count(*) FILTER (key <> '' AND operation ILIKE '%get%') AS read_count,
       coalesce(sum(bytessent), 0)::BIGINT AS sent_bytes
FROM (SELECT DISTINCT * EXCLUDE (log_file) FROM requests WHERE ts IS NOT NULL)
GROUP BY ALL
