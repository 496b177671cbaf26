SELECT w.key, write_ts, count(r.ts) AS read_count, date_diff('second', write_ts, min(r.ts)) AS first_read_delay_s
FROM (
    SELECT DISTINCT key, ts AS write_ts
    FROM key_requests
    WHERE httpstatus = '200' AND operation IN ('REST.PUT.OBJECT', 'REST.COPY.OBJECT', 'REST.POST.UPLOAD')
) w
LEFT JOIN key_reads r ON r.key = w.key AND r.ts >= write_ts AND r.ts < write_ts + INTERVAL 24 HOUR
GROUP BY w.key, write_ts
