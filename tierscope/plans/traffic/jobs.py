"""Job entry points that run the traffic analyses on the tables in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierscope.functions.times import REPORTING_TIME
from tierscope.plans.traffic import (
    blind_spots,
    cache_curve,
    hot_data,
    read_history,
    readers,
    request_load,
    restores,
    writes,
)
from tierscope.sources.tables import TableCatalog


def unmatched_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reads that the report drops because their key matches no live object."""
    tables = TableCatalog(spark, data_dir)
    return blind_spots.unmatched_reads(tables.inventory, tables.log)


def encoded_key_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return objects whose reads the report misses because the log percent-encodes their key."""
    tables = TableCatalog(spark, data_dir)
    return blind_spots.encoded_key_reads(tables.inventory, tables.log)


def modelled_vs_sent_bytes(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Compare the report's modelled read bytes with the bytes actually sent."""
    tables = TableCatalog(spark, data_dir)
    return blind_spots.modelled_vs_sent_bytes(tables.inventory, tables.log, as_of)


def reads_at_historic_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reads per folder, using each object's size at read time."""
    tables = TableCatalog(spark, data_dir)
    return blind_spots.reads_at_historic_size(tables.inventory, tables.log)


def top_objects_per_prefix(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the top five objects under each prefix by bytes read."""
    tables = TableCatalog(spark, data_dir)
    return hot_data.top_objects_per_prefix(tables.inventory, tables.log, as_of)


def read_concentration(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the minimum number of objects, and their total size, that cover each target share of reads."""
    tables = TableCatalog(spark, data_dir)
    return hot_data.read_concentration(tables.inventory, tables.log, as_of)


def prefix_working_set(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return each prefix's working set per lookback window."""
    tables = TableCatalog(spark, data_dir)
    return hot_data.prefix_working_set(tables.inventory, tables.log, as_of)


def hierarchical_hot_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most specific prefixes that account for a significant share of read traffic."""
    return hot_data.hierarchical_hot_prefixes(TableCatalog(spark, data_dir).log)


def daily_folder_reads(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return a gap-filled 90-day series of reads per folder, with rolling totals."""
    tables = TableCatalog(spark, data_dir)
    return read_history.daily_folder_reads(tables.inventory, tables.log, as_of)


def read_spike_days(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the days on which a folder's read count spiked above its baseline."""
    return read_history.read_spike_days(TableCatalog(spark, data_dir).log, as_of)


def read_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of reads by object age at read time."""
    tables = TableCatalog(spark, data_dir)
    return read_history.read_age_curve(tables.inventory, tables.log)


def idle_survival_curve(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Estimate the probability that a key stays unread for N days after a read."""
    return read_history.idle_survival_curve(TableCatalog(spark, data_dir).log, as_of)


def folder_readers(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Aggregate read volume by folder and requester."""
    tables = TableCatalog(spark, data_dir)
    return readers.folder_readers(tables.inventory, tables.log, as_of)


def reader_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's reads to distinguish bulk scans from point lookups."""
    return readers.reader_sessions(TableCatalog(spark, data_dir).log)


def repeated_downloads(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Count the downloads that a client-side cache would have avoided, per folder and requester."""
    return readers.repeated_downloads(TableCatalog(spark, data_dir).log, as_of)


def shared_reader_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group folders connected by shared readers so they can be migrated together."""
    return readers.shared_reader_groups(TableCatalog(spark, data_dir).log)


def outdated_client_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients that still use deprecated TLS, no TLS, or the legacy signature version."""
    return readers.outdated_client_audit(TableCatalog(spark, data_dir).log)


def request_mix_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, errors and bytes by month, bucket and operation, with subtotals."""
    return request_load.request_mix_totals(TableCatalog(spark, data_dir).log)


def prefix_peak_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prefix's peak requests per second and per minute, and its throttled request count."""
    return request_load.prefix_peak_request_rate(TableCatalog(spark, data_dir).log)


def request_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles by operation and object size."""
    return request_load.request_latency_percentiles(TableCatalog(spark, data_dir).log)


def abandoned_multipart_uploads(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return multipart uploads that were never completed or aborted, with the cost of their parts."""
    return writes.abandoned_multipart_uploads(TableCatalog(spark, data_dir).log, as_of)


def copy_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each copied object back to its original source."""
    return writes.copy_lineage(TableCatalog(spark, data_dir).log)


def archive_restore_usage(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Count rejected reads of archived objects and unused restores per folder."""
    tables = TableCatalog(spark, data_dir)
    return restores.archive_restore_usage(tables.inventory, tables.log, as_of)


def cache_hit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request and byte hit ratios for caches of several capacities in front of a cold storage class."""
    return cache_curve.cache_hit_curve(TableCatalog(spark, data_dir).log)
