"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

Each batch tokenizes only its own documents. It appends an entry with +1 document and the token count for
each new document, and a reversal of the recorded counts for each document it replaces or deletes. These
deltas are added to the stored totals. Entries, totals and the batch name are published in one atomic
commit, so a failed batch leaves no partial state and replaying a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.llm.documents import text_or_empty
from tierscope.llm.scratch import ScratchTables
from tierscope.llm.token_counts import Tokenizer
from tierscope.operators.joins import broadcast_if_small
from tierscope.sources.store import Store, StoredTable

GROUP_COLUMNS = ("source", "lang", "tokenizer")
_COUNTS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint"
)
ENTRIES = StoredTable("entries", f"doc_id bigint, {_COUNTS_SCHEMA}")
TOTALS = StoredTable("totals", _COUNTS_SCHEMA)
BATCHES = StoredTable("batches", "name string")


def _aggregate_net_counts(entries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_documents", "n_tokens")]
    return entries.groupBy(*group_cols).agg(*sums).filter("n_documents <> 0")


class TokenLedger:
    """A ledger stored at `path` that records counts from `tokenizers`. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str, tokenizers: Sequence[Tokenizer]):
        self.store = Store(spark, path)
        self._tokenizers = {tokenizer.version: tokenizer for tokenizer in tokenizers}

    def totals(self) -> DataFrame:
        """Return `n_documents` and `n_tokens` per non-empty (`source`, `lang`, `tokenizer`), including null keys."""
        return self.store.read(TOTALS)

    def document_counts(self) -> DataFrame:
        """Return the totals broken down by `doc_id`."""
        return _aggregate_net_counts(
            self.store.read(ENTRIES), ["doc_id", *GROUP_COLUMNS]
        )

    def apply(
        self,
        batch_name: str,
        documents: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch unless `batch_name` is already committed, and return whether it was applied.

        `documents` (`doc_id`, `text`, `source`, `lang`) are upserted by ID for this writer's tokenizers only,
        so applying them through a writer with a new tokenizer backfills that version's totals.
        `deleted` (`doc_id`) are removed for all versions. Unknown IDs are ignored, and an ID in both
        inputs is deleted, then inserted. Rows with a duplicate ID are all counted and are replaced together.
        Rows with a null ID can never be updated or deleted. A null text counts as a document with zero tokens.
        """
        if not self.store.read(BATCHES).filter(F.col("name") == batch_name).isEmpty():
            return False
        empty_df = self.store.read(ENTRIES).limit(0).withColumn("text", F.lit(""))
        documents, deleted = (
            empty_df if df is None else df for df in (documents, deleted)
        )
        with ScratchTables() as scratch, self.store.commit() as txn:
            deltas = self._counted(documents).unionByName(
                self._withdrawn(documents, deleted, scratch)
            )
            new_entries = txn.append(ENTRIES, deltas).drop("doc_id")
            txn.replace(
                TOTALS,
                _aggregate_net_counts(
                    self.totals().unionByName(new_entries), GROUP_COLUMNS
                ),
            )
            txn.append(
                BATCHES,
                self.store.spark.range(1, numPartitions=1).select(
                    F.lit(batch_name).alias("name")
                ),
            )
        return True

    def _counted(self, documents: DataFrame) -> DataFrame:
        counts = [
            F.struct(
                F.lit(version).alias("tokenizer"),
                tokenizer.count(text_or_empty()).alias("n_tokens"),
            )
            for version, tokenizer in self._tokenizers.items()
        ]
        key_cols = (
            F.col("doc_id").cast("bigint"),
            F.col("source").cast("string"),
            F.col("lang").cast("string"),
        )
        with_counts = documents.select(*key_cols, F.array(*counts).alias("counts"))
        return with_counts.selectExpr(
            "doc_id", "source", "lang", "inline(counts)", "1L AS n_documents"
        )

    def _withdrawn(
        self, documents: DataFrame, deleted: DataFrame, scratch: ScratchTables
    ) -> DataFrame:
        ids = documents.selectExpr("doc_id", "false AS gone").union(
            deleted.selectExpr("doc_id", "true AS gone")
        )
        changed_ids = scratch.save(
            ids.groupBy("doc_id").agg(F.max("gone").alias("gone"))
        )
        # The range filter enables file skipping, and broadcasting a small batch avoids shuffling the entries.
        in_range = F.col("doc_id").between(
            *changed_ids.select(F.min("doc_id"), F.max("doc_id")).first()
        )
        matched = (
            self.store.read(ENTRIES)
            .filter(in_range)
            .join(broadcast_if_small(changed_ids, row_bytes=64), "doc_id")
        )
        net_counts = _aggregate_net_counts(
            matched.filter(F.col("gone") | F.col("tokenizer").isin(*self._tokenizers)),
            ["doc_id", *GROUP_COLUMNS],
        )
        return net_counts.withColumns(
            {name: -F.col(name) for name in ("n_documents", "n_tokens")}
        )
