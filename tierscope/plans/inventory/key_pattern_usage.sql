SELECT regexp_replace(directory, '[0-9]+', '#', 'g') AS pattern,
       translate(regexp_extract(key, '\.([^./]*)$', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS extension,
       count(*) AS object_count, count(DISTINCT directory) AS directory_count,
       coalesce(sum(size), 0)::BIGINT AS total_bytes,
       sum(read_count)::BIGINT AS read_count_30d, sum(read_bytes)::BIGINT AS read_bytes_30d
FROM (SELECT *, regexp_extract(key, '(?s)^.*/') AS directory FROM object_months)
GROUP BY ALL
