"""Expose the inventory, access log and report to SQL users as persistent views in the session catalog.

The views are pure SQL, so querying them requires neither this library nor Python. Every query rereads
the source directories, and dropping a view leaves the underlying files intact.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from tierscope.functions.keys import MAX_LEVEL
from tierscope.functions.parsing import (
    modification_time_sql,
    request_time_sql,
    unsigned_number_sql,
)
from tierscope.functions.prices import GIB, MIN_REPORTED_DOLLARS, STANDARD
from tierscope.functions.times import WINDOW_DAYS, in_lookback_window_sql
from tierscope.operators.objects import IS_LIVE_SQL, VERSION_SQL
from tierscope.operators.requests import IS_READ_SQL
from tierscope.plans.report.cost_report import report_columns_sql
from tierscope.sources.access_logs import log_columns_sql, log_fields_sql
from tierscope.sources.inventory_csv import CsvDialect


def _quote_identifier(part: str) -> str:
    return f"`{part.replace('`', '``')}`"


def _quote_qualified_name(name: str) -> str:
    return ".".join(map(_quote_identifier, name.split(".")))


def _lines_sql(input_dir: str, skip_header: bool) -> str:
    source_sql = (
        f"text.{_quote_identifier(str(input_dir))} WITH (recursiveFileLookup = true)"
    )
    if not skip_header:
        return f"SELECT value AS line FROM {source_sql}"
    # Finding the header in pure SQL requires a window function, which buffers one file split at a time.
    return f"""
        SELECT line FROM (
            SELECT line, start = 0 AND turn = min(turn) OVER (PARTITION BY file, start) AS is_first
            FROM (SELECT value AS line, _metadata.file_path AS file, _metadata.file_block_start AS start,
                         monotonically_increasing_id() AS turn
                  FROM {source_sql})
        ) WHERE NOT is_first"""


def _parsed_sql(lines_sql: str, fields_sql: str, columns: list[str]) -> str:
    return f"SELECT {', '.join(columns)} FROM (SELECT line, explode(array({fields_sql})) AS fields FROM ({lines_sql}))"


def _report_sql(inventory_view: str, log_view: str, as_of: datetime | None) -> str:
    """Build the SQL for `prefix_cost_report`: aggregate each input by key, then roll up to directories and prefixes."""
    metrics = {"inv_total_bytes": ("sum", "size"), "first_log_ts": ("min", "first_ts")}
    metrics |= {"latest_log_ts": ("max", "last_ts")}
    metrics |= {
        "inv_first_ts": ("min", "lastmodified_ts"),
        "inv_latest_ts": ("max", "lastmodified_ts"),
    }
    for days in WINDOW_DAYS:
        metrics[f"op_count_{days}d"] = "sum", f"coalesce(reads_{days}, 0)"
        metrics[f"op_bytes_{days}d"] = "sum", f"coalesce(reads_{days} * size, 0)"
    counts = [
        f"count_if({in_lookback_window_sql('request_ts', as_of, days)}) AS reads_{days}"
        for days in WINDOW_DAYS
    ]
    return f"""
        WITH versions AS (
            SELECT key, {unsigned_number_sql("size")} AS size, {modification_time_sql()} AS lastmodified_ts
            FROM {inventory_view} WHERE key IS NOT NULL AND {IS_LIVE_SQL}
        ), objects AS (
            SELECT key, newest.* FROM (SELECT key, max({VERSION_SQL}) AS newest FROM versions GROUP BY key)
        ), per_key AS (
            SELECT key, min(request_ts) AS first_ts, max(request_ts) AS last_ts, {", ".join(counts)}
            FROM (SELECT key, {request_time_sql()} AS request_ts FROM {log_view} WHERE {IS_READ_SQL}) GROUP BY key
        ), leaves AS (
            SELECT substring_index(key, '/', least(greatest(size(split(key, '/')) - 1, 1), {MAX_LEVEL})) AS leaf,
                   {", ".join(f"{agg_func}({expr}) AS {name}" for name, (agg_func, expr) in metrics.items())}
            FROM objects LEFT JOIN per_key USING (key) GROUP BY leaf
        ), prefixes AS (
            SELECT substring_index(leaf, '/', level) AS prefix, CAST(level AS BIGINT) AS prefix_level,
                   {", ".join(f"{agg_func}({name}) AS {name}" for name, (agg_func, _) in metrics.items())}
            FROM (SELECT *, explode(sequence(1, size(split(leaf, '/')))) AS level FROM leaves)
            GROUP BY prefix, prefix_level
        )
        SELECT {", ".join(report_columns_sql())}
        FROM (SELECT *, inv_total_bytes / {GIB}D AS inv_total_gb FROM prefixes)
        WHERE inv_total_gb * {STANDARD.storage_per_gib}D >= {MIN_REPORTED_DOLLARS}D
        ORDER BY inv_total_bytes DESC, prefix"""


def register_views(
    spark: SparkSession,
    inventory_dir: str,
    log_dir: str,
    *,
    inventory_name: str = "object_inventory",
    log_name: str = "access_log",
    report_name: str = "prefix_cost_report",
    as_of: datetime | None = None,
    header: bool = True,
    dialect: CsvDialect = CsvDialect(),
) -> None:
    """Create or replace the three views. Names may be database-qualified. `as_of` defaults to query time."""
    inventory_sql = _parsed_sql(
        _lines_sql(inventory_dir, header), dialect.fields_sql(), dialect.columns_sql()
    )
    views = {
        inventory_name: f"{inventory_sql} WHERE line <> '' AND fields IS NOT NULL",
        log_name: _parsed_sql(
            _lines_sql(log_dir, False), log_fields_sql(), log_columns_sql()
        ),
        report_name: _report_sql(
            _quote_qualified_name(inventory_name),
            _quote_qualified_name(log_name),
            as_of,
        ),
    }
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {_quote_qualified_name(name)} AS {query}")
