SELECT key, ts::DATE AS read_date, count(*) AS read_count, min(ts) AS first_read_ts, max(ts) AS last_read_ts
FROM reads
WHERE ts IS NOT NULL
GROUP BY ALL
