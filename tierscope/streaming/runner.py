"""Apply each micro-batch of a stream to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierscope.sources.store import Transaction, Store

ApplyBatch = Callable[[DataFrame, Transaction], None]


def start_transactional_stream(
    stream_df: DataFrame,
    store: Store,
    apply_batch: ApplyBatch,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that calls `apply_batch` on each micro-batch, with one `store` transaction per batch.

    Spark may replay the last batch after a restart. The batch ID is committed atomically with its writes,
    so already committed batches are skipped. If `trigger_interval` (e.g. `"5 minutes"`) is omitted,
    the stream processes all available data and then stops.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if store.notes.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"{store.path} was filled by another stream, whose checkpoint is gone"
            )
        if batch_id > store.notes.get("batch_id", -1):
            with store.commit() as change:
                apply_batch(batch_df, change)
                change.notes.update(stream_id=stream_id, batch_id=batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.path}/checkpoint"
    )
    return writer.trigger(**trigger).start()
