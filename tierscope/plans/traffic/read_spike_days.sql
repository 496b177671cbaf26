WITH by_requester AS (
    SELECT folder, ts::DATE AS read_date, coalesce(requester, '-') AS requester, count(*) AS n
    FROM key_reads JOIN key_paths USING (key)
    GROUP BY ALL
),
daily AS (
    SELECT folder, read_date, sum(n)::BIGINT AS read_count,
           first(requester ORDER BY n DESC, requester) AS top_requester, max(n) AS top_requester_reads
    FROM by_requester
    GROUP BY ALL
)
SELECT today.folder, today.read_date, today.read_count,
       list_sort(list(coalesce(earlier.read_count, 0)))[14] AS usual_count,
       today.top_requester, today.top_requester_reads
FROM (SELECT *, unnest(range(1, 29))::INT AS back FROM daily) today
LEFT JOIN daily earlier ON earlier.folder = today.folder AND earlier.read_date = today.read_date - back
WHERE today.read_date BETWEEN DATE '2025-07-03' AND DATE '2025-09-30' AND today.read_count >= 10
GROUP BY today.folder, today.read_date, today.read_count, today.top_requester, today.top_requester_reads
HAVING today.read_count > 5 * usual_count
