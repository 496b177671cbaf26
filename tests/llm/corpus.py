"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.compare import assert_same_rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words İÉ",
    "a\x00 b\x00\x00 a",
    "😀 " * 30,
    "x" * 3_000,
]
_SYLLABLES = "ba ko mi ru te sha lo ven dri pa qué zu".split()
_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def generate_words(word_count: int, seed: object) -> list[str]:
    rng = random.Random(repr(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    ]


def generate_text(word_count: int, seed: object) -> str:
    return " ".join(generate_words(word_count, seed))


def replace_random_words(text: str, edit_count: int, seed: object) -> str:
    """Return `text` with `edit_count` randomly chosen words replaced."""
    words = text.split(" ")
    rng = random.Random(repr(seed))
    for position in rng.sample(range(len(words)), edit_count):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema | dict
) -> DataFrame:
    schema = pa.schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_documents_df(
    spark: SparkSession,
    texts: Sequence,
    ids: Sequence | None = None,
    sources: Sequence | None = None,
) -> DataFrame:
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text, source in zip(ids, texts, sources)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def make_labels_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, {"doc_id": pa.int64(), "label": pa.int32()})


def make_benchmark_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, {"item_id": pa.int64(), "text": pa.string()})


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]


def assert_matches_documents_sql(
    result: DataFrame, documents: DataFrame, query: str
) -> None:
    connection = duckdb.connect()
    connection.register("documents", documents.toArrow())
    cursor = connection.execute(query)
    assert result.columns == [name for name, *_ in cursor.description]
    assert_same_rows(result, cursor.fetchall())
