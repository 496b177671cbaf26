WITH paths AS (
    SELECT prefix AS path, prefix_level AS depth, parent, count(*) AS object_count,
           coalesce(sum(size), 0)::BIGINT AS total_bytes,
           coalesce(sum(size) FILTER (is_deepest), 0)::BIGINT AS direct_bytes
    FROM objects JOIN key_ancestors USING (key)
    GROUP BY ALL
)
SELECT child.*,
       child.total_bytes / nullif(coalesce(above.total_bytes, (SELECT sum(size) FROM objects)), 0) AS parent_share,
       rank() OVER (PARTITION BY child.parent ORDER BY child.total_bytes DESC) AS sibling_rank
FROM paths child LEFT JOIN paths above ON above.path = child.parent
