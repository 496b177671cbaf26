WITH points AS (
    SELECT prefix, delivery_date, count(*) AS objects, sum(size) AS bytes
    FROM delivered_objects JOIN key_prefixes USING (key)
    GROUP BY ALL
)
SELECT prefix, prefix_level, delivery_date, coalesce(objects, 0) AS object_count,
       coalesce(bytes, 0)::BIGINT AS total_bytes, total_bytes / 2 ** 30 * 0.022 AS standard_dollars,
       total_bytes - lag(total_bytes) OVER (PARTITION BY prefix ORDER BY delivery_date) AS byte_change
FROM (SELECT prefix, prefix_level, delivery_date FROM prefix_sizes, deliveries)
LEFT JOIN points USING (prefix, delivery_date)
