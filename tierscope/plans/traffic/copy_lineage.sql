WITH RECURSIVE done AS (
    SELECT * FROM requests WHERE httpstatus = '200' AND requestid NOT IN ('', '-') AND key NOT IN ('', '-')
),
parents AS (
    SELECT copied.key, first(source.key ORDER BY copied.ts, source.key) AS parent_key
    FROM done copied JOIN done source ON source.requestid = copied.requestid AND source.key <> copied.key
    WHERE copied.operation = 'REST.COPY.OBJECT' AND copied.ts IS NOT NULL AND source.operation = 'REST.COPY.OBJECT_GET'
    GROUP BY copied.key
),
-- Walking down from the keys without a parent never reaches a circle.
traced (key, origin_key, hops) AS (
    SELECT key, parent_key, 1::BIGINT FROM parents WHERE parent_key NOT IN (SELECT key FROM parents)
    UNION ALL
    SELECT parents.key, origin_key, hops + 1 FROM traced JOIN parents ON parents.parent_key = traced.key
)
SELECT key, parent_key, origin_key, hops FROM parents LEFT JOIN traced USING (key)
