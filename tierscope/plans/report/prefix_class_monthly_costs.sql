SELECT prefix, prefix_level, storage_class, window_days,
       inv_total_gb * storage_rate AS storage_dollars,
       read_bytes / 2 ** 30 * retrieval_rate + read_count / 1e4 * read_rate AS read_dollars,
       storage_dollars + read_dollars * 30 / window_days AS monthly_dollars
FROM costly_prefixes JOIN prefix_windows USING (prefix), classes
