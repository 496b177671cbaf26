WITH downloads AS (
    SELECT DISTINCT key, coalesce(requester, '-') AS requester, coalesce(remoteip, '-') AS remoteip,
                    requestid, ts, bytessent
    FROM key_reads
    WHERE operation = 'REST.GET.OBJECT' AND httpstatus = '200' AND bytessent > 0
      AND ts >= TIMESTAMP '2025-09-01' AND ts < TIMESTAMP '2025-10-01'
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY key, requester, remoteip, ts::DATE, bytessent) > 1 AS again FROM downloads
)
SELECT folder, requester, count(*) AS download_count, count(*) FILTER (again) AS repeat_count,
       sum(bytessent)::BIGINT AS sent_bytes, (sum(bytessent) FILTER (again))::BIGINT AS repeated_bytes
FROM numbered JOIN key_paths USING (key)
GROUP BY folder, requester
HAVING repeat_count > 0
