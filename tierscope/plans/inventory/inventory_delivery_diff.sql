WITH this AS (SELECT * FROM delivered_objects JOIN deliveries USING (delivery_date) WHERE previous_date IS NOT NULL),
previous AS (
    SELECT next_date AS delivery_date, key, size, lastmodified_ts
    FROM delivered_objects JOIN deliveries USING (delivery_date)
    WHERE next_date IS NOT NULL
)
SELECT delivery_date, key,
       CASE WHEN previous.key IS NULL THEN 'added' WHEN this.key IS NULL THEN 'removed' ELSE 'modified' END AS change,
       previous.size AS old_size, this.size AS new_size
FROM this FULL JOIN previous USING (delivery_date, key)
WHERE this.key IS NULL OR previous.key IS NULL
   OR this.size IS DISTINCT FROM previous.size OR this.lastmodified_ts IS DISTINCT FROM previous.lastmodified_ts
