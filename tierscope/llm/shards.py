"""Shuffle numpy records as batched binary messages when one Spark row per record would be too expensive.

A message is a row `shard, sender, name, payload` whose payload holds fixed-width records. Spark shuffles
the messages, and a single task processes everything sent to a shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.llm.arrays import find_run_starts

MESSAGE_SCHEMA = "shard int, payload binary"
OUTBOX_TYPE = "array<struct<shard: int, payload: binary>>"
# Starting a Python task and writing its file cost about as much as processing one shard, so batch several per task.
_SHARDS_PER_TASK = 4


def argsort_by_shard(shard_ids: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort records by destination shard."""
    return np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )


def build_messages(records: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Group `records` into one message per destination shard, preserving their order."""
    order = argsort_by_shard(shard_ids)
    starts = find_run_starts(shard_ids[order])
    offsets = (np.append(starts, len(order)) * records.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    payloads = pa.BinaryArray.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(
        {"shard": shard_ids[order[starts]].astype(np.int32), "payload": payloads}
    )


def build_outbox(records: np.ndarray, shard_ids: np.ndarray) -> pa.Array:
    """Return the output of `build_messages` as a single `OUTBOX_TYPE` value."""
    messages = build_messages(records, shard_ids).to_struct_array()
    return pa.ListArray.from_arrays([0, len(messages)], messages)


def compress_records(records: np.ndarray) -> bytes:
    """Compress records by byte plane (all first bytes, then all second bytes, ...), which suits small numbers.

    All-zero planes are omitted and flagged in a header.
    """
    plane_mask = np.array(
        [tuple(np.bitwise_or.reduce(records[name]) for name in records.dtype.names)],
        records.dtype,
    )
    plane_mask, planes = (
        plane_mask.view(np.uint8),
        records.view(np.uint8).reshape(-1, records.itemsize).T,
    )
    # Always keep the first plane so that the record count can be recovered.
    plane_mask[0] = 1
    content = b"".join(planes[offset].copy() for offset in np.flatnonzero(plane_mask))
    return plane_mask.tobytes() + zstandard.compress(content, 1)


@dataclass(frozen=True)
class Inbox:
    """The payloads a shard received under one message name, concatenated in sender order."""

    data: np.ndarray
    senders: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, messages: pa.Table, name: str) -> Inbox:
        rows = np.flatnonzero(pc.equal(messages["name"], name).to_numpy())
        senders = messages["sender"].to_numpy()[rows]
        order = np.argsort(senders, kind="stable")
        payloads = messages["payload"].take(rows[order]).combine_chunks()
        sizes = pc.binary_length(payloads).to_numpy()
        return cls(
            np.frombuffer(payloads.buffers()[2] or b"", np.uint8, sizes.sum()),
            senders[order],
            sizes,
        )

    def records(self, dtype: np.dtype) -> np.ndarray:
        return self.data.view(dtype)

    def sender_of_each(self, dtype: np.dtype) -> np.ndarray:
        return np.repeat(self.senders, self.sizes // dtype.itemsize)

    def unpacked(self, dtype: np.dtype) -> np.ndarray:
        """Decompress the records of a single payload produced by `compress_records`."""
        offsets = np.flatnonzero(self.data[: dtype.itemsize])
        planes = np.frombuffer(
            zstandard.decompress(self.data[dtype.itemsize :]), np.uint8
        ).reshape(len(offsets), -1)
        records = np.zeros((planes.shape[1], dtype.itemsize), np.uint8)
        for offset, plane in zip(offsets, planes):
            records[:, offset] = plane
        return records.ravel().view(dtype)


def local_messages(df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot binary `columns` of `df` (one row per shard) into self-addressed messages named after each column."""
    return df.unpivot("shard", columns, "name", "payload").withColumn(
        "sender", F.col("shard")
    )


def explode_outbox(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Explode an `OUTBOX_TYPE` column of `df` (one row per shard) into messages. `name` defaults to `column`."""
    return df.select(
        F.col("shard").alias("sender"),
        F.lit(name or column).alias("name"),
        F.inline(column),
    )


def map_shards(
    func: Callable[..., pa.Table], schema: str, shards: range, *message_dfs: DataFrame
) -> DataFrame:
    """Call `func(shard, name=inbox, ...)`, one shard at a time, for each of `shards` that receives a message."""

    def process_shard(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
        names = messages["name"].unique().to_pylist()
        return func(
            key[0].as_py(), **{name: Inbox.of(messages, name) for name in names}
        )

    messages_df = reduce(DataFrame.unionByName, message_dfs).filter(
        F.col("shard").between(shards[0], shards[-1])
    )
    n_cores = messages_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        len(shards), n_cores * math.ceil(len(shards) / (n_cores * _SHARDS_PER_TASK))
    )
    # Adjacent shards share a partition and therefore an output file, which readers of other shards can skip.
    assigned_df = messages_df.withColumn(
        "task", F.expr(f"int((shard - {shards[0]}) * {n_tasks}L div {len(shards)})")
    )
    return (
        assigned_df.repartitionById(n_tasks, "task")
        .groupBy("shard", "task")
        .applyInArrow(process_shard, schema)
    )
