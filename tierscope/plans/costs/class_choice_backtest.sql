WITH periods (period, first_day, last_day) AS (
    VALUES (1, DATE '2025-08-02', DATE '2025-08-31'), (2, DATE '2025-09-01', DATE '2025-09-30')
),
period_usage AS (
    SELECT prefix, period, any_value(inv_total_gb) AS stored_gib,
           count(*) FILTER (ts::DATE BETWEEN first_day AND last_day) AS read_count,
           coalesce(sum(size) FILTER (ts::DATE BETWEEN first_day AND last_day), 0) / 2 ** 30 AS read_gib
    FROM costly_prefixes LEFT JOIN prefix_reads USING (prefix), periods
    GROUP BY prefix, period
),
costs AS (
    SELECT prefix, period, storage_class,
           stored_gib * storage_rate + (read_gib * retrieval_rate + read_count / 1e4 * read_rate) AS dollars,
           row_number() OVER (PARTITION BY prefix, period ORDER BY dollars, class_order) AS place
    FROM period_usage, classes
)
SELECT p.prefix, p.prefix_level, chosen.storage_class AS chosen_class, paid.dollars AS chosen_dollars,
       best.storage_class AS hindsight_class, best.dollars AS hindsight_dollars
FROM costly_prefixes p
JOIN costs chosen ON chosen.prefix = p.prefix AND chosen.period = 1 AND chosen.place = 1
JOIN costs paid ON paid.prefix = p.prefix AND paid.period = 2 AND paid.storage_class = chosen.storage_class
JOIN costs best ON best.prefix = p.prefix AND best.period = 2 AND best.place = 1
