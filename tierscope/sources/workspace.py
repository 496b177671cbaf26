"""Shared scratch directory for intermediate results, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tierscope.sources.files import HadoopFileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierscope-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name_prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_checkpoint_dir(spark)}/tierscope/{name_prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, name_prefix: str
) -> str:
    """Return `output_dir` if given, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, name_prefix)


def _write_scratch_copy(rows: DataFrame) -> tuple[DataFrame, str]:
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, "step")
    rows.write.parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path), scratch_path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch Parquet files and read them back. The files are deleted on application exit.

    This truncates the lineage and lets several steps reuse one computation. Unlike a checkpoint, the
    copy supports column pruning and has accurate size statistics, which Spark uses to choose join strategies.
    """
    materialized_df, scratch_path = _write_scratch_copy(rows)
    HadoopFileSystem(rows.sparkSession, scratch_path).remove_scratch(
        scratch_path, at_exit=True
    )
    return materialized_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on block exit, so long-running streams do not accumulate them."""
    materialized_df, scratch_path = _write_scratch_copy(rows)
    try:
        yield materialized_df
    finally:
        HadoopFileSystem(rows.sparkSession, scratch_path).remove_scratch(scratch_path)
