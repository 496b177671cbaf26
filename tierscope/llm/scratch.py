"""Intermediate tables on shared storage, written to keep the peak disk usage of long jobs low.

Each table is stored as Parquet under `spark.checkpoint.dir`, so losing an executor requires recomputing
only the current step. Once a table is written its upstream shuffle files are no longer needed, so Spark
is configured to delete them immediately instead of waiting for garbage collection.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tierscope.sources.files import HadoopFileSystem
from tierscope.sources.workspace import new_scratch_path

_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


@contextmanager
def _write_settings(spark: SparkSession) -> Iterator[None]:
    previous_conf = {
        key: old
        for key, value in _WRITE_SETTINGS.items()
        if (old := spark.conf.get(key)) != value
    }
    for key in previous_conf:
        spark.conf.set(key, _WRITE_SETTINGS[key])
    try:
        yield
    finally:
        for key, old in previous_conf.items():
            spark.conf.set(key, old)


def _write(dfs: Sequence[DataFrame], directory: str) -> DataFrame:
    spark = dfs[0].sparkSession
    paths = [f"{directory}/{i}" for i in range(len(dfs))]
    with _write_settings(spark):
        for df, path in zip(dfs, paths):
            df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
                path, compression="zstd"
            )
    return spark.read.schema(dfs[0].schema).parquet(*paths)


def materialize(*dfs: DataFrame) -> DataFrame:
    """Write `dfs` sequentially to a single table that is deleted when the application exits."""
    spark = dfs[0].sparkSession
    directory = new_scratch_path(spark, "result")
    table = _write(dfs, directory)
    HadoopFileSystem(spark, directory).remove_scratch(directory, at_exit=True)
    return table


class ScratchTables:
    """Context manager for one operator's intermediate tables. Unreleased tables are deleted on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def save(self, *dfs: DataFrame) -> DataFrame:
        """Write `dfs` sequentially to a single scratch table."""
        directory = new_scratch_path(dfs[0].sparkSession, "step")
        table = _write(dfs, directory)
        self._folders[table] = directory
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `save`. Later steps must not read them."""
        for table in tables:
            directory = self._folders.pop(table)
            HadoopFileSystem(table.sparkSession, directory).remove_scratch(directory)
