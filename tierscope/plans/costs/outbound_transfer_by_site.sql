SELECT folder,
       coalesce(nullif(lower(regexp_extract(referrer, '^"https?://([[:alnum:].-]+)', 1)), ''), '(direct)') AS site,
       count(*) AS request_count, sum(outbound_bytes)::BIGINT AS sent_bytes,
       sum(outbound_bytes) / 2 ** 30 * (FROM transfer_rate) AS transfer_dollars
FROM billable_requests JOIN key_paths ON key_paths.key = coalesce(nullif(billable_requests.key, ''), '-')
WHERE outbound_bytes IS NOT NULL
GROUP BY folder, site
