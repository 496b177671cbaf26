WITH points AS (
    SELECT prefix, prefix_level, delivery_date - DATE '2025-12-30' AS day, next_date IS NULL AS is_current,
           count(key) AS objects, coalesce(sum(size), 0)::BIGINT AS bytes
    FROM (SELECT prefix, prefix_level, delivery_date, next_date FROM prefix_sizes, deliveries)
    LEFT JOIN (SELECT prefix, delivery_date, key, size FROM delivered_objects JOIN key_prefixes USING (key))
        USING (prefix, delivery_date)
    GROUP BY ALL
)
SELECT prefix, prefix_level, max(bytes) FILTER (is_current) AS current_bytes,
       CASE WHEN min(bytes) = max(bytes) THEN 0
            ELSE (count(*) * sum(day * bytes::HUGEINT) - sum(day) * sum(bytes))
                 / (count(*) * sum(day::BIGINT * day) - sum(day) * sum(day)) END AS bytes_per_day,
       greatest(avg(bytes) - bytes_per_day * avg(day), 0) AS forecast_bytes,
       forecast_bytes / 2 ** 30 * 0.022 AS forecast_dollars
FROM points
GROUP BY prefix, prefix_level
HAVING max(objects) FILTER (is_current) > 0
