WITH edition_objects AS (
    SELECT deliveries.delivery_date AS as_of_date, key, CASE WHEN modified IS NOT NULL THEN bytes END AS size
    FROM deliveries JOIN listing ON listing.delivery_date <= deliveries.delivery_date
    WHERE live
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, key ORDER BY modified DESC NULLS LAST, bytes DESC NULLS LAST) = 1
),
counted AS (
    SELECT *,
           (SELECT count(*) FROM reads WHERE reads.key = o.key AND ts >= as_of_date - 30 AND ts < as_of_date) AS n
    FROM edition_objects o
)
SELECT as_of_date, prefix, prefix_level, sum(size)::BIGINT AS inv_total_bytes,
       inv_total_bytes / 2 ** 30 * 0.022::DOUBLE AS inv_total_dollar_standard,
       sum(n)::BIGINT AS op_count_30d, coalesce(sum(n * size), 0)::BIGINT AS op_bytes_30d
FROM counted JOIN key_prefixes USING (key)
GROUP BY as_of_date, prefix, prefix_level
HAVING inv_total_dollar_standard >= 10
