WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY requester, remoteip ORDER BY ts) + INTERVAL 1800 SECOND, true)
              AS starts
    FROM (SELECT coalesce(requester, '-') AS requester, coalesce(remoteip, '-') AS remoteip, ts, key, bytessent
          FROM key_reads)
)
SELECT requester, remoteip, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS read_count,
       count(DISTINCT key) AS key_count, coalesce(sum(bytessent), 0)::BIGINT AS sent_bytes
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY requester, remoteip ORDER BY ts) AS session FROM marked)
GROUP BY requester, remoteip, session
