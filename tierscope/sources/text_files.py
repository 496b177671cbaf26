"""Read text files as one row per line, including compressed files and subdirectories."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierscope.sources.tables import MAX_BATCH_BYTES


def _read_text_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", True).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under `path` into a `line` column, one row per line."""
    return _read_text_files(spark, path).select(F.col("value").alias("line"))


def stream_lines(
    spark: SparkSession, path: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream `file_name` and `line` rows from files as they arrive under `path`."""
    reader = spark.readStream.option("recursiveFileLookup", True).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def read_lines_without_header(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_lines`, but skip the first line of each file regardless of its content.

    The CSV reader's `header` option would drop the first non-blank line instead. A task reads its
    file splits sequentially, so the header is the first row of a split at offset 0. Finding it sends
    only one hash per row to Python and requires no shuffle.
    """

    @F.arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = None
        for batch in batches:
            split_ids = batch.to_numpy()
            differs = split_ids != np.roll(split_ids, 1)
            if len(split_ids):
                differs[0], previous_id = split_ids[0] != previous_id, split_ids[-1]
            yield pa.array(differs)

    split_start = F.col("_metadata.file_block_start")
    is_first_in_split = differs_from_previous.asNondeterministic()(
        F.xxhash64("_metadata.file_path", split_start)
    )
    flagged_lines = _read_text_files(spark, path).select(
        F.col("value").alias("line"),
        (is_first_in_split & (split_start == 0)).alias("is_first"),
    )
    return flagged_lines.filter(~F.col("is_first")).select("line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_name`, 1-based `line_no` and `line` for every line under `path`.

    Lines are numbered within each file split, then offset by the line counts of the preceding
    splits, so a large file is never sorted by a single task.
    """
    split_keys = ["file_name", "piece_start"]
    lines = _read_text_files(spark, path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("piece_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line"),
    )
    file_window = Window.partitionBy("file_name").orderBy("piece_start")
    offsets = (
        lines.groupBy(*split_keys)
        .count()
        .withColumn("offset", F.sum("count").over(file_window) - F.col("count"))
    )
    position = F.row_number().over(
        Window.partitionBy(*split_keys).orderBy("read_order")
    )
    return (
        lines.withColumn("position", position)
        .join(offsets, split_keys)
        .select(
            "file_name", (F.col("offset") + F.col("position")).alias("line_no"), "line"
        )
    )
