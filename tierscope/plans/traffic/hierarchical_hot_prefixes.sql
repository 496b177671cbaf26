-- From level 5 up, the keys under each hot prefix leave the pool of unclaimed reads.
WITH counted AS (
    SELECT key, prefix, prefix_level, count(*) AS n, (SELECT count(*) FROM key_reads) AS everything
    FROM key_reads JOIN key_prefixes USING (key)
    GROUP BY key, prefix, prefix_level
),
claimed_5 AS (
    SELECT * FROM counted WHERE prefix_level = 5 QUALIFY 200 * sum(n) OVER (PARTITION BY prefix) >= everything
),
claimed_4 AS (
    SELECT * FROM claimed_5 UNION ALL
    SELECT * FROM counted ANTI JOIN claimed_5 USING (key)
    WHERE prefix_level = 4 QUALIFY 200 * sum(n) OVER (PARTITION BY prefix) >= everything
),
claimed_3 AS (
    SELECT * FROM claimed_4 UNION ALL
    SELECT * FROM counted ANTI JOIN claimed_4 USING (key)
    WHERE prefix_level = 3 QUALIFY 200 * sum(n) OVER (PARTITION BY prefix) >= everything
),
claimed_2 AS (
    SELECT * FROM claimed_3 UNION ALL
    SELECT * FROM counted ANTI JOIN claimed_3 USING (key)
    WHERE prefix_level = 2 QUALIFY 200 * sum(n) OVER (PARTITION BY prefix) >= everything
),
claimed AS (
    SELECT * FROM claimed_2 UNION ALL
    SELECT * FROM counted ANTI JOIN claimed_2 USING (key)
    WHERE prefix_level = 1 QUALIFY 200 * sum(n) OVER (PARTITION BY prefix) >= everything
)
SELECT prefix, prefix_level, sum(n)::BIGINT AS own_reads,
       (SELECT sum(n) FROM counted WHERE counted.prefix = claimed.prefix)::BIGINT AS total_reads
FROM claimed
GROUP BY prefix, prefix_level
