SELECT bucket, key, versionid, bytes AS size, modified AS lastmodified_ts, storageclass, delivery_date
FROM listing
WHERE live
