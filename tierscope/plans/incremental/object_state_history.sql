-- Within a run, a delivery's number less its number among the key's equal states stays the same.
WITH states AS (
    SELECT key, delivery_date, bytes AS size, modified AS lastmodified_ts, storageclass
    FROM listing
    WHERE live
    QUALIFY row_number() OVER (
        PARTITION BY key, delivery_date
        ORDER BY modified DESC NULLS LAST, bytes DESC NULLS LAST, storageclass NULLS LAST) = 1
),
runs AS (
    SELECT *, delivery_no
              - row_number() OVER (PARTITION BY key, size, lastmodified_ts, storageclass ORDER BY delivery_date)
              AS run
    FROM states
    JOIN (SELECT *, row_number() OVER (ORDER BY delivery_date) AS delivery_no FROM deliveries) USING (delivery_date)
)
SELECT key, min(delivery_date) AS valid_from, first(next_date ORDER BY delivery_date DESC) AS valid_to,
       size, lastmodified_ts, storageclass
FROM runs
GROUP BY key, size, lastmodified_ts, storageclass, run
