-- The terms that the jobs' SQL statements share.
WITH
classes (class_order, storage_class, listed_as, storage_rate, retrieval_rate, read_rate) AS (
    VALUES (1, 'standard', 'STANDARD', 0.022::DOUBLE, 0::DOUBLE, 0::DOUBLE),
           (2, 'standard_ia', 'STANDARD_IA', 0.0128, 0.01, 0.01),
           (3, 'glacier_instant_retrieval', 'GLACIER_IR', 0.0041, 0.03, 0.1),
           (4, 'glacier_flexible_retrieval', 'GLACIER', 0.00376, 0.01, 0.51),
           (5, 'glacier_deep_archive', 'DEEP_ARCHIVE', 0.00128, 0.02, 1.01)
),
-- All seven classes as they are billed: the default terms, or those of `class_terms` where it gives any.
tariffs AS (
    SELECT storage_class, listed_as, restore_rate::DOUBLE AS restore_rate,
           coalesce(storage_per_gib, storage) AS storage_rate, coalesce(retrieval_per_gib, retrieval) AS retrieval_rate,
           coalesce(per_10k_reads, request) AS request_rate, coalesce(per_10k_writes, 0.05) AS write_rate,
           coalesce(per_10k_transitions, move) AS move_rate, coalesce(min_stay_days, stay) AS min_days,
           coalesce(min_billed_bytes, least_size) AS min_bytes
    FROM (VALUES ('standard', 'STANDARD', 0.022, 0, 0, 0, 0, 0, 0),
                 ('standard_ia', 'STANDARD_IA', 0.0128, 0.01, 0.01, 0, 0.1, 30, 131072),
                 ('glacier_instant_retrieval', 'GLACIER_IR', 0.0041, 0.03, 0.1, 0, 0.2, 90, 131072),
                 ('glacier_flexible_retrieval', 'GLACIER', 0.00376, 0.01, 0.01, 0.5, 0.3, 90, 0),
                 ('glacier_deep_archive', 'DEEP_ARCHIVE', 0.00128, 0.02, 0.01, 1, 0.5, 180, 0),
                 ('intelligent_tiering', 'INTELLIGENT_TIERING', 0.02, 0, 0, 0, 0.1, 0, 0),
                 ('onezone_ia', 'ONEZONE_IA', 0.01, 0.01, 0.01, 0, 0.1, 30, 131072)
         ) AS usual (storage_class, listed_as, storage, retrieval, request, restore_rate, move, stay, least_size)
         LEFT JOIN class_terms ON storageclass = listed_as
),
transfer_rate AS (SELECT coalesce(max(transfer_per_gib), 0.09) FROM class_terms WHERE storageclass = 'STANDARD'),
windows AS (
    SELECT window_days, TIMESTAMP '2025-10-01' - to_days(window_days) AS window_start
    FROM unnest([1, 7, 14, 21, 30, 60, 90]) AS days (window_days)
),

-- Listing rows with their valid size (bytes) and valid modification time in UTC (modified).
listing AS (
    SELECT *,
           coalesce(islatest = 'true' AND isdeletemarker = 'false' AND key IS NOT NULL, false) AS live,
           CASE WHEN regexp_full_match(size, '[0-9]{1,18}') THEN TRY_CAST(size AS BIGINT) END AS bytes,
           CASE WHEN regexp_full_match(lastmodifieddate,
                        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
                     AND lastmodifieddate NOT LIKE '0000%'
                     AND (lastmodifieddate LIKE '%Z' OR right(lastmodifieddate, 5) <= '18:00')
                THEN TRY_CAST(regexp_replace(lastmodifieddate, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                     - to_minutes(CASE WHEN lastmodifieddate LIKE '%Z' THEN 0
                                       ELSE TRY_CAST(lastmodifieddate[-6:-4] AS INT) * 60
                                            + TRY_CAST(lastmodifieddate[-6] || lastmodifieddate[-2:] AS INT) END)
           END AS modified
    FROM object_inventory
),
deliveries AS (
    SELECT delivery_date,
           lag(delivery_date) OVER (ORDER BY delivery_date) AS previous_date,
           lead(delivery_date) OVER (ORDER BY delivery_date) AS next_date
    FROM (SELECT DISTINCT delivery_date FROM object_inventory)
),
newest_listing AS (
    SELECT * FROM listing WHERE delivery_date = (SELECT max(delivery_date) FROM object_inventory)
),

-- Objects over all deliveries, and as each single delivery shows them.
objects AS (
    SELECT key, CASE WHEN modified IS NOT NULL THEN bytes END AS size, modified AS lastmodified_ts
    FROM listing
    WHERE live
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY modified DESC NULLS LAST, bytes DESC NULLS LAST) = 1
),
delivered_objects AS (
    SELECT delivery_date, key, CASE WHEN modified IS NOT NULL THEN bytes END AS size, modified AS lastmodified_ts
    FROM listing
    WHERE live
    QUALIFY row_number() OVER (
        PARTITION BY delivery_date, key ORDER BY modified DESC NULLS LAST, bytes DESC NULLS LAST) = 1
),
versions AS (
    SELECT key, modified,
           bool_or(isdeletemarker = 'false') AS holds_data,
           coalesce(max(bytes) FILTER (isdeletemarker = 'false'), 0) AS size
    FROM listing
    WHERE key IS NOT NULL AND modified IS NOT NULL AND isdeletemarker IN ('true', 'false')
    GROUP BY key, modified
),

-- Log rows with their valid request time (ts), and the kinds of rows that jobs count.
requests AS (
    SELECT *,
           CASE WHEN regexp_full_match(requestdatetime,
                        '(?s)\d\d?/[A-Za-z]{3}/\d{4}:([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d.{6}')
                     AND requestdatetime NOT LIKE '%/0000:%'
                THEN try_strptime(requestdatetime[:-7], '%-d/%b/%Y:%-H:%-M:%-S')
           END AS ts
    FROM access_log
),
reads AS (SELECT * FROM requests WHERE key <> '' AND operation ILIKE '%get%'),
key_requests AS (SELECT * FROM requests WHERE ts IS NOT NULL AND key NOT IN ('', '-')),
key_reads AS (SELECT * FROM reads WHERE ts IS NOT NULL AND key <> '-'),
object_reads AS (SELECT reads.*, size, lastmodified_ts FROM reads JOIN objects USING (key)),

-- Each log record once, under its decoded key unless a listing has the key as it is logged.
decoded_keys AS (
    SELECT key, TRY(url_decode(key)) AS meant
    FROM (SELECT key FROM access_log WHERE contains(key, '%') EXCEPT SELECT key FROM object_inventory)
    WHERE regexp_full_match(key, '([^%]|%[[:xdigit:]]{2})*')
),
real_requests AS (
    SELECT * EXCLUDE (meant) REPLACE (coalesce(meant, key) AS key), bucket_name AS bucket
    FROM (SELECT DISTINCT * EXCLUDE (log_file) FROM requests) LEFT JOIN decoded_keys USING (key)
),
billable_requests AS (
    SELECT *, CASE WHEN bytessent > 0 AND remoteip NOT IN ('', '-', '::1') AND NOT regexp_matches(
                       lower(remoteip), '^((10|127|192\.168|172\.(1[6-9]|2\d|30|31))\.|f[cd][[:xdigit:]]{2}:)')
                   THEN bytessent END AS outbound_bytes
    FROM real_requests
    WHERE ts >= TIMESTAMP '2025-09-01' AND ts < TIMESTAMP '2025-10-01'
      AND NOT regexp_full_match(coalesce(httpstatus, ''), '5\d\d')
),

-- Every key of either table with its folder, and with each prefix that it lies under.
key_paths AS (
    SELECT key, segments, len(segments) AS segment_count,
           segments[1] AS top_prefix,
           list_aggregate(segments[:least(greatest(len(segments) - 1, 1), 2)], 'string_agg', '/') AS folder
    FROM (
        SELECT key, string_split(key, '/') AS segments
        FROM (SELECT key FROM object_inventory UNION SELECT key FROM access_log UNION SELECT meant FROM decoded_keys)
        WHERE key IS NOT NULL
    )
),
key_ancestors AS (
    SELECT key, prefix_level, list_aggregate(segments[:prefix_level], 'string_agg', '/') AS prefix,
           CASE WHEN prefix_level > 1 THEN list_aggregate(segments[:prefix_level - 1], 'string_agg', '/') END AS parent,
           prefix_level = greatest(segment_count - 1, 1) AS is_deepest
    FROM (SELECT *, unnest(generate_series(1, greatest(segment_count - 1, 1))) AS prefix_level FROM key_paths)
),
key_prefixes AS (SELECT key, prefix_level, prefix, parent FROM key_ancestors WHERE prefix_level <= 5),

-- Every prefix with its size, with its reads in each window, and with its monthly cost in each class.
prefix_sizes AS (
    SELECT prefix, prefix_level, parent, count(*) AS object_count, sum(size)::BIGINT AS inv_total_bytes,
           sum(size)::BIGINT / 2 ** 30 AS inv_total_gb,
           min(lastmodified_ts) AS inv_first_ts, max(lastmodified_ts) AS inv_latest_ts
    FROM objects JOIN key_prefixes USING (key)
    GROUP BY prefix, prefix_level, parent
),
costly_prefixes AS (SELECT * FROM prefix_sizes WHERE inv_total_gb * 0.022::DOUBLE >= 10),
prefix_reads AS (SELECT * FROM object_reads JOIN key_prefixes USING (key)),
prefix_windows AS (
    SELECT prefix, window_days,
           count(*) FILTER (ts >= window_start) AS read_count,
           coalesce(sum(size) FILTER (ts >= window_start), 0)::BIGINT AS read_bytes
    FROM prefix_sizes LEFT JOIN prefix_reads USING (prefix), windows
    GROUP BY prefix, window_days
),
prefix_window_columns AS (
    SELECT prefix,
           n[1] AS op_count_1d, b[1] AS op_bytes_1d, n[2] AS op_count_7d, b[2] AS op_bytes_7d,
           n[3] AS op_count_14d, b[3] AS op_bytes_14d, n[4] AS op_count_21d, b[4] AS op_bytes_21d,
           n[5] AS op_count_30d, b[5] AS op_bytes_30d, n[6] AS op_count_60d, b[6] AS op_bytes_60d,
           n[7] AS op_count_90d, b[7] AS op_bytes_90d
    FROM (
        SELECT prefix, list(read_count ORDER BY window_days) AS n, list(read_bytes ORDER BY window_days) AS b
        FROM prefix_windows
        GROUP BY prefix
    )
),
prefix_read_spans AS (
    SELECT prefix, min(ts) AS first_log_ts, max(ts) AS latest_log_ts
    FROM prefix_sizes LEFT JOIN prefix_reads USING (prefix)
    GROUP BY prefix
),
prefix_class_costs AS (
    SELECT prefix, prefix_level, parent, class_order, storage_class,
           coalesce(inv_total_gb, 0) * storage_rate
               + (read_bytes / 2 ** 30 * retrieval_rate + read_count / 1e4 * read_rate) AS dollars
    FROM prefix_sizes JOIN prefix_windows USING (prefix), classes
    WHERE window_days = 30
),
object_months AS (
    SELECT key, objects.size, count(ts) FILTER (ts >= TIMESTAMP '2025-09-01') AS read_count,
           (read_count * coalesce(objects.size, 0))::BIGINT AS read_bytes, max(ts) AS last_read_ts
    FROM objects LEFT JOIN reads USING (key)
    GROUP BY key, objects.size
),

-- Raw log lines cut into fields. `fits` says whether a line is well-formed, `ts` is its valid time.
log_line_parts AS (
    SELECT file_name, line_no, line,
           regexp_extract(line,
               '(?s)^(?P<a>[^ ]* [^ ]*) \[(?P<b>.*?)\] (?P<c>(?:[^ ]* ){4}[^ ]*) (?P<d>-|"[^"]*") '
               || '(?P<e>(?:-|\d*)(?: [^ ]*){6}) (?P<f>-|"[^"]*") (?P<g>.*)$',
               ['owner', 'stamp', 'request', 'uri', 'response', 'agent', 'rest']) AS part
    FROM access_log_lines
),
log_line_fields AS (
    SELECT file_name, line_no, line, part.uri <> '' AS fits,
           CASE WHEN part.uri <> '' THEN
               string_split(part.owner, ' ') || [part.stamp] || string_split(part.request, ' ') || [part.uri]
               || string_split(part.response, ' ') || [part.agent] || string_split(part.rest, ' ')
           END AS fields,
           CASE WHEN regexp_full_match(part.stamp, '(?s)\d\d?/[A-Za-z]{3}/\d{4}:([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d.{6}')
                     AND part.stamp NOT LIKE '%/0000:%'
                THEN try_strptime(part.stamp[:-7], '%-d/%b/%Y:%-H:%-M:%-S')
           END AS ts
    FROM log_line_parts
)
