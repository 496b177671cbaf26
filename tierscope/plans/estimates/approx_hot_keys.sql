SELECT key, count(*) AS read_estimate, (SELECT count(*) FROM key_reads) AS total_reads
FROM key_reads
GROUP BY key
HAVING read_estimate * 1000 >= (SELECT count(*) FROM key_reads)
