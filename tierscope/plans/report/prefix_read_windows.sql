SELECT prefix, prefix_level, inv_total_bytes, first_log_ts, latest_log_ts, COLUMNS('^op_')
FROM prefix_sizes JOIN prefix_read_spans USING (prefix) JOIN prefix_window_columns USING (prefix)
