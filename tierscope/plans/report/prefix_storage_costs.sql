SELECT prefix, prefix_level, object_count, inv_total_bytes, inv_total_gb, inv_first_ts, inv_latest_ts,
       inv_total_gb * 0.022 AS inv_total_dollar_standard,
       inv_total_gb * 0.0128 AS inv_total_dollar_standard_ia,
       inv_total_gb * 0.00128 AS inv_total_dollar_glacier_deep_archive,
       inv_total_gb * 0.00376 AS inv_total_dollar_glacier_flexible_retrieval,
       inv_total_gb * 0.0041 AS inv_total_dollar_glacier_instant_retrieval
FROM prefix_sizes
