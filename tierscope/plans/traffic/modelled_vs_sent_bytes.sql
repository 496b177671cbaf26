SELECT prefix, prefix_level, count(*) AS read_count,
       count(*) FILTER (httpstatus = '200') AS full_reads,
       count(*) FILTER (httpstatus = '206') AS range_reads,
       count(*) FILTER (httpstatus = '304') AS unchanged_reads,
       count(*) FILTER (coalesce(httpstatus, '') NOT IN ('200', '206', '304')) AS other_reads,
       coalesce(sum(size), 0)::BIGINT AS modelled_bytes, coalesce(sum(bytessent), 0)::BIGINT AS sent_bytes,
       sent_bytes / nullif(modelled_bytes, 0) AS sent_ratio
FROM prefix_reads
WHERE ts >= TIMESTAMP '2025-09-01'
GROUP BY prefix, prefix_level
