WITH spellings AS (
    SELECT prefix, rtrim(translate(prefix, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '/') AS loose
    FROM (SELECT prefix FROM prefix_sizes UNION SELECT prefix FROM prefix_owners)
),
listed_spellings AS (
    SELECT loose, min(prefix) AS nearest FROM spellings JOIN prefix_sizes USING (prefix) GROUP BY loose
),
entries AS (
    SELECT *, row_number() OVER (
        PARTITION BY prefix, team IS NULL ORDER BY assigned_on DESC NULLS LAST, entry_id DESC) AS recency
    FROM prefix_owners LEFT JOIN spellings USING (prefix) LEFT JOIN listed_spellings USING (loose)
),
judged AS (
    SELECT *,
           CASE WHEN prefix IS NULL OR team IS NULL THEN 'incomplete'
                WHEN recency > 1 THEN 'superseded'
                WHEN prefix IN (SELECT prefix FROM prefix_sizes) THEN 'in_force'
                WHEN nearest IS NOT NULL THEN 'misspelt'
                WHEN len(string_split(prefix, '/')) > 5 THEN 'too_deep'
                ELSE 'no_match' END AS verdict
    FROM entries
)
SELECT entry_id, prefix, team, verdict, CASE WHEN verdict = 'misspelt' THEN nearest END AS meant_prefix FROM judged
