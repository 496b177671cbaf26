"""Detect new input from a table's file listing, so that reruns can skip already processed files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.sources.store import Store, StoredTable
from tierscope.sources.tables import TableCatalog
from tierscope.sources.workspace import materialized

SEEN_FILES = StoredTable("seen_files", "path string, length bigint, modified bigint")


def merge_new_files(
    store: Store,
    tables: TableCatalog,
    table_name: str,
    merge_fn: Callable[[Store, DataFrame], DataFrame],
) -> DataFrame:
    """Call `merge_fn` with the rows of the table's new or modified files, and return its result.

    The scan starts at the modification time of the oldest such file, and files are marked as seen only
    after the merge. `merge_fn` must therefore be idempotent, which failure recovery requires anyway.
    """
    with materialized(
        tables.files(table_name).join(
            store.read(SEEN_FILES), SEEN_FILES.columns, "anti"
        )
    ) as new_files:
        min_modified = new_files.select(F.min("modified")).first()[0]
        if min_modified is None:
            return merge_fn(store, tables.read(table_name).limit(0))
        is_recent = F.col("_metadata.file_modification_time") >= F.timestamp_micros(
            F.lit(min_modified)
        )
        result = merge_fn(store, tables.read(table_name).filter(is_recent))
        with store.commit() as txn:
            txn.append(SEEN_FILES, new_files)
    return result
