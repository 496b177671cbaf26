WITH RECURSIVE links AS (
    SELECT DISTINCT folder, requester
    FROM access_log JOIN key_paths USING (key)
    WHERE operation = 'REST.GET.OBJECT' AND httpstatus IN ('200', '206')
      AND requester NOT IN ('', '-') AND key NOT IN ('', '-')
),
neighbours AS (SELECT DISTINCT a.folder, b.folder AS other FROM links a JOIN links b USING (requester)),
reachable (folder, other) AS (
    SELECT folder, folder FROM links
    UNION
    SELECT reachable.folder, neighbours.other FROM reachable JOIN neighbours ON neighbours.folder = reachable.other
),
members AS (SELECT folder, min(other) AS group_id FROM reachable GROUP BY folder),
totals AS (
    SELECT group_id, count(DISTINCT folder) AS group_folders, count(DISTINCT requester) AS group_requesters
    FROM members JOIN links USING (folder)
    GROUP BY group_id
)
SELECT folder, group_id, group_folders, group_requesters FROM members JOIN totals USING (group_id)
