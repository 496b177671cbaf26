"""Versioned Parquet tables with atomic commits for fault-tolerant incremental updates.

Plain Parquet has no transactions, so a job that overwrites its own input loses data if it fails
midway. Instead, each commit writes new directories, followed by a small version manifest that lists
the active directories and the job's progress metadata (`notes`). A commit that fails before writing
its manifest leaves the tables unchanged. A store supports only one writer at a time.

Nothing is deleted: readers of an earlier version keep working, and `superseded_folders` lists the
directories that a retention policy may expire.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierscope.sources.files import HadoopFileSystem

# Small files are compacted after this many appends. Compacted files are not rewritten again,
# unless they hold partial aggregates and their partition receives further appends.
APPENDS_BEFORE_COMPACTION = 50
_FRESH, _COMPACTED = "write=w", "write=c"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


@dataclass(frozen=True)
class StoredTable:
    """Definition of a table in a store, optionally partitioned by a non-null date or numeric column.

    With `combine`, appended rows are partial aggregates, which that function reduces to one row per key
    on read or compaction. `subfolders` only controls the file layout of an unpartitioned table.
    """

    name: str
    schema: str
    partition_by: str | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None
    subfolders: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def combined(self, df: DataFrame) -> DataFrame:
        return self.combine(df).select(*self.columns) if self.combine else df

    def holds(self, folder: str, partitions: Collection | None) -> bool:
        """Return whether `folder` belongs to one of `partitions`; `None` matches the whole table."""
        return partitions is None or _parse_partition_value(folder) in {
            str(value) for value in partitions
        }


class Store:
    """A set of tables under `path` that are updated together atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = HadoopFileSystem(spark, self.path)
        self._version = 0
        self._folders: dict[str, list[str]] = {}
        self.notes: dict[str, Any] = {}
        if versions := self._files.names(f"{self.path}/versions"):
            manifest = json.loads(
                self._files.read_text(f"{self.path}/versions/{versions[-1]}")
            )
            self._version = manifest["version"]
            self._folders = manifest["folders"]
            self.notes = manifest["notes"]

    def folders(
        self, table: StoredTable, partitions: Collection | None = None
    ) -> list[str]:
        """Return the table's active data directories, relative to the table root."""
        return [
            folder
            for folder in self._folders.get(table.name, [])
            if table.holds(folder, partitions)
        ]

    def read(
        self, table: StoredTable, partitions: Collection | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later commits do not affect it."""
        return table.combined(self.read_as_written(table, partitions))

    def read_as_written(
        self, table: StoredTable, partitions: Collection | None = None
    ) -> DataFrame:
        """Read a snapshot without applying `combine`, so that callers can filter it first."""
        return self._load(table, self.folders(table, partitions))

    def publish(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` in its own transaction and return the written rows."""
        with self.commit() as transaction:
            return transaction.replace(table, df)

    @contextmanager
    def commit(self) -> Iterator[Transaction]:
        """Open a transaction and atomically commit its writes and metadata if the block succeeds."""
        transaction = Transaction(self, dict(self._folders), dict(self.notes))
        yield transaction
        version = self._version + 1
        manifest = {
            "version": version,
            "folders": transaction.folders,
            "notes": transaction.notes,
        }
        self._files.publish_text(
            f"{self.path}/versions", f"{version:012d}.json", json.dumps(manifest)
        )
        self._version, self._folders, self.notes = (
            version,
            transaction.folders,
            transaction.notes,
        )

    def superseded_folders(self, table: StoredTable) -> list[str]:
        """Return the data directories the table no longer references. Call only while no job is writing."""
        active_folders = {folder.partition("/")[0] for folder in self.folders(table)}
        root = f"{self.path}/{table.name}"
        return [
            f"{root}/{name}"
            for name in self._files.names(root)
            if name not in active_folders
        ]

    def _load(self, table: StoredTable, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(table.schema)
        if not folders:
            return reader.parquet().limit(0)
        root = f"{self.path}/{table.name}"
        return (
            reader.option("basePath", root)
            .parquet(*[f"{root}/{f}" for f in folders])
            .select(*table.columns)
        )

    def _write(
        self, table: StoredTable, df: DataFrame, folder_prefix: str = _FRESH
    ) -> list[str]:
        folder = f"{folder_prefix}{uuid.uuid4().hex}"
        path = f"{self.path}/{table.name}/{folder}"
        df = df.to(StructType.fromDDL(table.schema))
        if table.partition_by is None:
            df.write.partitionBy(*table.subfolders).parquet(path)
            return [folder]
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        df.hint("rebalance", table.partition_by).write.partitionBy(
            table.partition_by
        ).parquet(path)
        return [f"{folder}/{name}" for name in self._files.names(path)]


@dataclass
class Transaction:
    """The staged writes of one commit. They are not visible through `store` until committed."""

    store: Store
    folders: dict[str, list[str]]
    notes: dict[str, Any]

    def append(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Append `df` to the table and return the written rows."""
        self._compact_if_due(table)
        return self.replace(table, df, partitions=())

    def replace(
        self, table: StoredTable, df: DataFrame, partitions: Collection | None = None
    ) -> DataFrame:
        """Overwrite the given partitions, or the whole table, with `df` and return the written rows."""
        new_folders = self.store._write(table, df)
        retained_folders = [
            folder
            for folder in self.folders.get(table.name, [])
            if not table.holds(folder, partitions)
        ]
        self.folders[table.name] = retained_folders + new_folders
        return self.store._load(table, new_folders)

    def _compact_if_due(self, table: StoredTable) -> None:
        folders = self.folders.get(table.name, [])
        uncompacted = [folder for folder in folders if folder.startswith(_FRESH)]
        if (
            len({folder.partition("/")[0] for folder in uncompacted})
            < APPENDS_BEFORE_COMPACTION
        ):
            return
        to_compact = set(uncompacted)
        if table.combine:
            affected_partitions = (
                set(map(_parse_partition_value, uncompacted))
                if table.partition_by
                else None
            )
            to_compact = {
                folder for folder in folders if table.holds(folder, affected_partitions)
            }
        df = table.combined(self.store._load(table, sorted(to_compact))).hint(
            "rebalance"
        )
        self.folders[table.name] = [
            f for f in folders if f not in to_compact
        ] + self.store._write(table, df, _COMPACTED)


def get_partition_values(table: StoredTable, df: DataFrame) -> list[str]:
    """Collect the distinct partition values in `df`: at most one per day spanned, or per key bucket."""
    partition_values = df.select(table.partition_by).distinct()
    return [
        row[0]
        for row in partition_values.select(partition_values[0].cast("string")).collect()
    ]
