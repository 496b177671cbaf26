WITH changes AS (
    SELECT key, objectsize, ts, operation = 'REST.DELETE.OBJECT' AS deletes
    FROM requests
    WHERE key <> '' AND httpstatus IN ('200', '204') AND ts >= (SELECT max(delivery_date) FROM object_inventory)
      AND operation IN ('REST.DELETE.OBJECT', 'REST.PUT.OBJECT', 'REST.COPY.OBJECT', 'REST.POST.UPLOAD')
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC, deletes DESC, objectsize DESC NULLS LAST) = 1
)
SELECT key, size, lastmodified_ts, 'inventory' AS source
FROM delivered_objects ANTI JOIN changes USING (key)
WHERE delivery_date = (SELECT max(delivery_date) FROM object_inventory)
UNION ALL
SELECT key, objectsize, ts, 'log' FROM changes WHERE NOT deletes
