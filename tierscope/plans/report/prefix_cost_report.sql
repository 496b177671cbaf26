WITH priced_by_class AS (
    SELECT prefix, prefix_level, inv_total_bytes, inv_total_gb,
           first_log_ts::DATE::VARCHAR AS first_s3_logs_date,
           latest_log_ts::DATE::VARCHAR AS latest_s3_logs_date,
           inv_first_ts::DATE::VARCHAR AS first_s3_inventory_date,
           inv_latest_ts::DATE::VARCHAR AS latest_s3_inventory_date,
           inv_total_gb * 0.022 AS inv_total_dollar_standard,
           inv_total_gb * 0.0128 AS inv_total_dollar_standard_ia,
           inv_total_gb * 0.00128 AS inv_total_dollar_glacier_deep_archive,
           inv_total_gb * 0.00376 AS inv_total_dollar_glacier_flexible_retrieval,
           inv_total_gb * 0.0041 AS inv_total_dollar_glacier_instant_retrieval,
           COLUMNS('^op_(?:count|bytes)_\d+d$'),
           COLUMNS('^(op_bytes_\d+d)$') / 2 ** 30 * 0.01 AS '\1_dollar_standard_ia',
           COLUMNS('^(op_count_\d+d)$') / 1e4 * 0.01 AS '\1_dollar_standard_ia',
           COLUMNS('^(op_bytes_\d+d)$') / 2 ** 30 * 0.02 AS '\1_dollar_glacier_deep_archive',
           COLUMNS('^(op_count_\d+d)$') / 1e4 + COLUMNS('^(op_count_\d+d)$') / 1e4 * 0.01
               AS '\1_dollar_glacier_deep_archive',
           COLUMNS('^(op_bytes_\d+d)$') / 2 ** 30 * 0.01 AS '\1_dollar_glacier_flexible_retrieval',
           COLUMNS('^(op_count_\d+d)$') / 1e4 * 0.5 + COLUMNS('^(op_count_\d+d)$') / 1e4 * 0.01
               AS '\1_dollar_glacier_flexible_retrieval',
           COLUMNS('^(op_bytes_\d+d)$') / 2 ** 30 * 0.03 AS '\1_dollar_glacier_instant_retrieval',
           COLUMNS('^(op_count_\d+d)$') / 1e4 * 0.1 AS '\1_dollar_glacier_instant_retrieval'
    FROM costly_prefixes JOIN prefix_read_spans USING (prefix) JOIN prefix_window_columns USING (prefix)
)
SELECT COLUMNS(lambda name: NOT contains(name, 'd_dollar')),
       COLUMNS('_1d_'), COLUMNS('_7d_'), COLUMNS('_14d_'), COLUMNS('_21d_'),
       COLUMNS('_30d_'), COLUMNS('_60d_'), COLUMNS('_90d_')
FROM priced_by_class
ORDER BY inv_total_bytes DESC, prefix
