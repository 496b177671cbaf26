SELECT key, objects.size, lastmodified_ts, min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery
FROM objects JOIN listing USING (key)
WHERE live
GROUP BY ALL
