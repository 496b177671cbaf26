SELECT key, ts AS read_ts, lag(ts) OVER (PARTITION BY key ORDER BY ts) AS previous_read_ts,
       date_diff('second', previous_read_ts, ts) // 86400 AS idle_days
FROM (SELECT DISTINCT key, ts FROM key_reads)
QUALIFY idle_days >= 30
