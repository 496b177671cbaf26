SELECT prefix, card, storage_class,
       inv_total_gb * storage_per_gib AS storage_dollars,
       read_bytes / 2 ** 30 * coalesce(retrieval_per_gib, 0) AS retrieval_dollars,
       read_count / 1e4 * coalesce(per_10k_reads, 0) AS request_dollars
FROM costly_prefixes JOIN prefix_windows USING (prefix), rate_cards
WHERE window_days = 30
