-- From level 5 up, a prefix costs the less of a rule of its own and what its children can save.
WITH costs AS (
    SELECT prefix, prefix_level, parent, min(dollars) FILTER (class_order = 1) AS standard, min(dollars) + 1 AS ruled
    FROM prefix_class_costs
    GROUP BY ALL
),
level_5 AS (SELECT *, least(ruled, standard) AS best FROM costs WHERE prefix_level = 5),
level_4 AS (
    SELECT *, least(ruled, standard - (SELECT coalesce(sum(standard - best), 0) FROM level_5 WHERE parent = c.prefix))
              AS best
    FROM costs c WHERE prefix_level = 4
),
level_3 AS (
    SELECT *, least(ruled, standard - (SELECT coalesce(sum(standard - best), 0) FROM level_4 WHERE parent = c.prefix))
              AS best
    FROM costs c WHERE prefix_level = 3
),
level_2 AS (
    SELECT *, least(ruled, standard - (SELECT coalesce(sum(standard - best), 0) FROM level_3 WHERE parent = c.prefix))
              AS best
    FROM costs c WHERE prefix_level = 2
)
SELECT prefix, standard AS standard_dollars,
       least(ruled, standard - (SELECT coalesce(sum(standard - best), 0) FROM level_2 WHERE parent = c.prefix))
           AS planned_dollars
FROM costs c WHERE prefix_level = 1
