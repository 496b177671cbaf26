SELECT prefix, prefix_level, coalesce(listed_as, 'OTHER') AS storageclass, count(*) AS version_count,
       coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
       total_bytes / 2 ** 30 * storage_rate AS dollars,
       total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY prefix), 0) AS byte_share
FROM (SELECT DISTINCT * FROM newest_listing WHERE isdeletemarker = 'false') AS stored
JOIN key_prefixes USING (key)
LEFT JOIN classes ON listed_as = stored.storageclass
GROUP BY prefix, prefix_level, listed_as, storage_rate
