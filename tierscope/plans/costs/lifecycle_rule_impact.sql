WITH matches AS (
    SELECT rule_id, size, storage_rate,
           row_number() OVER (PARTITION BY key ORDER BY storage_rate, rule_id) = 1 AS wins
    FROM lifecycle_rules
    JOIN classes ON storage_class = target_class AND class_order > 1
    JOIN objects ON starts_with(key, key_prefix)
    WHERE status = 'Enabled' AND size >= coalesce(min_size, 0)
      AND epoch_us(lastmodified_ts) <= epoch_us(TIMESTAMP '2025-10-01') - min_age_days * 86400000000::HUGEINT
)
SELECT rule_id, count(size) AS matched_objects, count(*) FILTER (wins) AS won_objects,
       coalesce(sum(size) FILTER (wins), 0)::BIGINT AS won_bytes,
       coalesce(won_bytes / 2 ** 30 * (0.022 - any_value(storage_rate)), 0) AS saving_dollars
FROM lifecycle_rules LEFT JOIN matches USING (rule_id)
GROUP BY rule_id
