WITH items AS (
    SELECT folder, key[length(folder) + 1:] AS rest, size, count(*) OVER (PARTITION BY folder) AS objects
    FROM objects JOIN key_paths USING (key)
    WHERE size IS NOT NULL
)
SELECT a.folder AS folder_a, b.folder AS folder_b, a.objects AS objects_a, b.objects AS objects_b,
       count(*) / (a.objects + b.objects - count(*)) AS similarity
FROM items a JOIN items b ON a.rest = b.rest AND a.size = b.size AND a.folder < b.folder
WHERE a.objects >= 5 AND b.objects >= 5
GROUP BY a.folder, b.folder, a.objects, b.objects
HAVING count(*) * 5 >= (a.objects + b.objects - count(*)) * 4
