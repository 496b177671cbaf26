-- Keys are compared as hexadecimal bytes, so bytes that are no valid UTF-8 simply match no object.
WITH decoded AS (
    SELECT list_aggregate(
               list_transform(regexp_extract_all(key, '%..|[^%]+'),
                              lambda piece: CASE WHEN piece[1] = '%' THEN upper(piece[2:]) ELSE hex(piece) END),
               'string_agg', '') AS bytes
    FROM reads
    WHERE key NOT IN (SELECT key FROM objects) AND regexp_full_match(key, '([^%]|%[0-9A-Fa-f]{2})*')
)
SELECT key, (SELECT count(*) FROM reads WHERE reads.key = objects.key) AS exact_reads, count(*) AS decoded_reads
FROM objects JOIN decoded ON bytes = hex(key)
GROUP BY key
