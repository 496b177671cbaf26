SELECT prefix, prefix_level, inv_total_bytes, COLUMNS('^op_'),
       first_log_ts, latest_log_ts, inv_first_ts, inv_latest_ts, inv_total_gb
FROM prefix_sizes JOIN prefix_read_spans USING (prefix) JOIN prefix_window_columns USING (prefix)
