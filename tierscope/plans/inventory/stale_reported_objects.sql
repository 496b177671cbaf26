SELECT key, size,
       (SELECT max(delivery_date) FROM listing WHERE live AND listing.key = objects.key) AS last_live_delivery,
       CASE WHEN key IN (SELECT key FROM newest_listing WHERE islatest = 'true' AND isdeletemarker = 'true')
                THEN 'deleted'
            WHEN key IN (SELECT key FROM newest_listing) THEN 'not_live'
            ELSE 'gone' END AS reason
FROM objects
WHERE key NOT IN (SELECT key FROM newest_listing WHERE live)
