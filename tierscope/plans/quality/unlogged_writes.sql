WITH written AS (
    SELECT key, modified::DATE AS write_date, max(size) AS size
    FROM versions
    WHERE holds_data AND modified >= TIMESTAMP '2025-07-03' AND modified < TIMESTAMP '2025-10-01'
    GROUP BY key, write_date
),
checked AS (
    SELECT *, EXISTS (
        FROM real_requests
        WHERE real_requests.key = written.key AND abs(ts::DATE - write_date) <= 1 AND httpstatus = '200'
          AND operation IN ('REST.PUT.OBJECT', 'REST.COPY.OBJECT', 'REST.POST.UPLOAD')
    ) AS is_logged
    FROM written
)
SELECT write_date, count(*) AS written_keys, count(*) FILTER (NOT is_logged) AS unlogged_keys,
       coalesce(sum(size) FILTER (NOT is_logged), 0)::BIGINT AS unlogged_bytes, avg(is_logged::INT) AS logged_share
FROM checked
GROUP BY write_date
