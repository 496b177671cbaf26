SELECT prefix, prefix_level, inv_total_bytes, COLUMNS('^op_')
FROM costly_prefixes JOIN prefix_window_columns USING (prefix)
