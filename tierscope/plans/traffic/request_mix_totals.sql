SELECT (3 - grouping(month) - grouping(bucket_name) - grouping(operation))::INT AS detail,
       month, bucket_name, operation, count(*) AS request_count,
       count(*) FILTER (regexp_full_match(httpstatus, '4\d\d')) AS client_errors,
       count(*) FILTER (regexp_full_match(httpstatus, '5\d\d')) AS server_errors,
       coalesce(sum(bytessent), 0)::BIGINT AS sent_bytes,
       count(DISTINCT requester) FILTER (requester <> '-') AS requester_count
FROM (
    SELECT * REPLACE (coalesce(bucket_name, '-') AS bucket_name, coalesce(operation, '-') AS operation),
           strftime(ts, '%Y-%m') AS month
    FROM requests
    WHERE ts IS NOT NULL
)
GROUP BY ROLLUP (month, bucket_name, operation)
HAVING count(*) > 0
