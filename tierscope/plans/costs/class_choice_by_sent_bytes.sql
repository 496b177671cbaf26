WITH measured AS (
    SELECT prefix, count(*) AS read_count,
           sum(CASE WHEN upper(operation) LIKE '%.GET.OBJECT' THEN bytessent ELSE size END) AS read_bytes
    FROM real_requests JOIN objects USING (key) JOIN key_prefixes USING (key)
    WHERE key <> '' AND ts >= TIMESTAMP '2025-09-01' AND httpstatus IN ('200', '206')
      AND (upper(operation) LIKE '%.GET.OBJECT' OR upper(operation) LIKE '%.COPY.OBJECT_GET')
    GROUP BY prefix
),
costs AS (
    SELECT prefix, costly_prefixes.prefix_level, class_order, storage_class, dollars AS modelled,
           inv_total_gb * storage_rate
               + (coalesce(read_bytes, 0) / 2 ** 30 * retrieval_rate + coalesce(read_count, 0) / 1e4 * read_rate)
               AS actual
    FROM costly_prefixes JOIN prefix_class_costs USING (prefix) JOIN classes USING (class_order, storage_class)
         LEFT JOIN measured USING (prefix)
)
SELECT prefix, prefix_level,
       first(storage_class ORDER BY modelled, class_order) AS modelled_class,
       first(actual ORDER BY modelled, class_order) AS modelled_dollars,
       first(storage_class ORDER BY actual, class_order) AS measured_class, min(actual) AS measured_dollars
FROM costs
GROUP BY prefix, prefix_level
