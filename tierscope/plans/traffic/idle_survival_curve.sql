WITH spells AS (
    SELECT top_prefix, lead(day) OVER (PARTITION BY key ORDER BY day) AS closed_on,
           coalesce(closed_on, DATE '2025-09-30') - day AS days
    FROM (SELECT DISTINCT key, ts::DATE AS day FROM key_reads WHERE ts < TIMESTAMP '2025-10-01')
    JOIN key_paths USING (key)
),
steps AS (
    SELECT top_prefix, days,
           1 - count(*) / (SELECT count(*) FROM spells s
                           WHERE s.top_prefix = spells.top_prefix AND s.days >= spells.days)
               AS factor
    FROM spells
    WHERE closed_on IS NOT NULL
    GROUP BY top_prefix, days
)
SELECT top_prefix, window_days AS idle_days, count(*) AS spell_count, count(*) FILTER (days >= window_days) AS at_risk,
       (SELECT coalesce(product(factor), 1) FROM steps
        WHERE steps.top_prefix = spells.top_prefix AND steps.days <= window_days) AS survival
FROM spells, windows
GROUP BY top_prefix, window_days
