SELECT folder, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(back) AS window_start, count(*) AS request_count,
       count(*) FILTER (regexp_full_match(httpstatus, '[45]\d\d')) AS error_count
FROM key_requests JOIN key_paths USING (key), unnest([0, 5]) AS slides (back)
GROUP BY ALL
HAVING error_count >= 5 AND 2 * error_count > request_count
