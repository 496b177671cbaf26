"""Data sources and sinks: raw files, Parquet tables, stored tables and the shared scratch directory."""
