SELECT coalesce(requester, '-') AS requester, coalesce(useragent, '-') AS useragent, count(*) AS request_count,
       count(*) FILTER (tlsversion IN ('TLSv1', 'TLSv1.1')) AS old_tls_count,
       count(*) FILTER (tlsversion = '-') AS plain_count,
       count(*) FILTER (sigv = 'SigV2') AS old_signature_count,
       count(DISTINCT remoteip) FILTER (outdated AND remoteip <> '-') AS address_count,
       max(ts) FILTER (outdated) AS last_outdated_ts
FROM (SELECT *, tlsversion IN ('TLSv1', 'TLSv1.1', '-') OR sigv = 'SigV2' AS outdated FROM requests)
WHERE tlsversion IS NOT NULL
GROUP BY 1, 2
HAVING bool_or(outdated)
