SELECT segments[-1] AS file_name, size, count(*) AS copy_count,
       first(key ORDER BY lastmodified_ts, key) AS original_key,
       size * (copy_count - 1) AS extra_bytes, extra_bytes / 2 ** 30 * 0.022 AS extra_dollars
FROM objects JOIN key_paths USING (key)
WHERE segments[-1] <> '' AND size > 0
GROUP BY segments[-1], size
HAVING copy_count > 1
