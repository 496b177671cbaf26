"""Alerts for windows in which most requests to a folder fail, e.g. after a mistaken transition to an archive class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierscope.functions.keys import folder
from tierscope.functions.times import truncate_to_week
from tierscope.operators.merge import read_matching_rows, sum_combiner
from tierscope.operators.requests import keyed_requests, status_in
from tierscope.sources.store import Transaction, Store, StoredTable
from tierscope.sources.workspace import materialized
from tierscope.streaming.runner import start_transactional_stream

WINDOW = "10 minutes"
SLIDE = "5 minutes"
MIN_ERRORS = 5

_SCHEMA = "folder string, window_start timestamp_ntz, request_count bigint, error_count bigint, week date"
_COUNT_COLUMNS = ("request_count", "error_count")
# Both tables store per-batch deltas. Windows below the alert threshold are kept too: late records can
# trigger an alert, or lower the error rate enough to retract one.
WINDOW_COUNTS = StoredTable(
    "window_counts", _SCHEMA, partition_by="week", combine=sum_combiner(*_COUNT_COLUMNS)
)
ALERTS = StoredTable(
    "alerts", _SCHEMA, partition_by="week", combine=sum_combiner(*_COUNT_COLUMNS)
)


def _filter_error_bursts(counts: DataFrame) -> DataFrame:
    return WINDOW_COUNTS.combined(counts).filter(
        f"error_count >= {MIN_ERRORS} AND 2 * error_count > request_count"
    )


def _apply_requests(requests: DataFrame, change: Transaction) -> None:
    window_counts = (
        requests.groupBy("folder", F.window("request_ts", WINDOW, SLIDE))
        .agg(
            F.count("*").alias("request_count"),
            F.count_if("failed").alias("error_count"),
        )
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "week": truncate_to_week("window.start"),
            }
        )
        .drop("window")
    )
    with materialized(window_counts) as batch_counts:
        stored_counts = read_matching_rows(
            change.store, WINDOW_COUNTS, batch_counts, ["folder", "window_start"]
        )
        retractions = _filter_error_bursts(stored_counts).withColumns(
            {name: -F.col(name) for name in _COUNT_COLUMNS}
        )
        change.append(
            ALERTS,
            ALERTS.combined(
                _filter_error_bursts(
                    stored_counts.unionByName(batch_counts)
                ).unionByName(retractions)
            ),
        )
        change.append(WINDOW_COUNTS, batch_counts)


def start_error_bursts(
    log: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the alerts table from a log stream."""
    requests = keyed_requests(log).select(
        folder(), "request_ts", status_in(4, 5).alias("failed")
    )
    return start_transactional_stream(requests, store, _apply_requests, every)


def read_alerts(store: Store) -> DataFrame:
    """Return the folders and windows in which most requests failed, based on the records processed so far."""
    return store.read(ALERTS).drop("week")
