"""Test every operator's contract for empty tables, nulls, duplicate rows and IDs, and column name conflicts."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_benchmark_df,
    make_labels_df,
    generate_text,
    table,
)
from tierscope.llm.decontamination import mark_contamination
from tierscope.llm.jaccard_join import near_duplicate_groups
from tierscope.llm.lm_scoring import score_with_language_model
from tierscope.llm.main_text import train_default_extractor, extract_main_text
from tierscope.llm.mixing import plan_mix, assign_cyclic_weights
from tierscope.llm.quality_rules import assess_quality
from tierscope.llm.repeats import remove_repeats
from tierscope.llm.rule_ensemble import score_quality, train_quality_classifier
from tierscope.llm.toxicity import score_toxicity, train_toxicity_classifier

DUPLICATE_TEXT = generate_text(80, "twice")
ROWS = [
    *[(doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    *[(-(2**63), DUPLICATE_TEXT, "en", "web", 1)] * 2,
    (2**63 - 1, generate_text(30_000, "long"), "en", "web", 1),
    (3, generate_text(40, "same id"), "en", "", 1),
    (None, generate_text(40, "no id"), "en", "web", 1),
    (None, None, None, None, None),
]
CONFLICTING_COLUMNS = [
    "key",
    "document",
    "data",
    "words",
    "group",
    "count",
    "start",
    "label",
    "item",
    "spans",
    "a.b",
    "x y",
]


def make_duplicate_text_benchmark(documents_df):
    return make_benchmark_df(documents_df.sparkSession, [(1, DUPLICATE_TEXT)])


def labels(documents_df):
    return make_labels_df(
        documents_df.sparkSession, [(3, 1), (4, 0), (None, 1), (5, None)]
    )


# Each entry is (operator, output column, expected value for both duplicate rows). None only requires them to match.
OPERATORS = {
    "language_model": (score_with_language_model, "n_tokens", 81),
    "repeats": (remove_repeats, "kept_text", ""),
    "quality_rules": (assess_quality, "kept", True),
    "quality_model": (
        lambda df: score_quality(df, train_quality_classifier(df, labels(df))),
        "score",
        None,
    ),
    "toxicity": (
        lambda df: score_toxicity(df, train_toxicity_classifier(df, labels(df))),
        "score",
        None,
    ),
    "mix": (
        lambda df: plan_mix(df, assign_cyclic_weights(df, [1]), 2, 2),
        "taken",
        160,
    ),
    "near_duplicates": (near_duplicate_groups, "group_size", 2),
    "leaks": (
        lambda df: mark_contamination(df, make_duplicate_text_benchmark(df)),
        "contaminated",
        True,
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected operators on both tables concurrently, since query planning dominates jobs this small."""

    def run_operator(name: str, rows: list) -> tuple:
        operator, column, _ = OPERATORS[name]
        extra_columns = [
            F.lit("untouched").alias(column_name)
            for column_name in [*CONFLICTING_COLUMNS, column.upper()]
        ]
        result_df = operator(
            table(spark.newSession(), rows, DOCUMENTS_SCHEMA).select(
                "*", *extra_columns
            )
        )
        return result_df.dtypes, result_df.collect()

    selected_operators = {
        test.callspec.params["name"]
        for test in request.session.items
        if "outcomes" in test.fixturenames
    }
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (name, bool(rows)): pool.submit(run_operator, name, rows)
            for name in selected_operators
            for rows in (ROWS, [])
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_passthrough_columns(outcomes, name):
    (dtypes, rows), (_, column, expected) = (
        outcomes[name, True].result(),
        OPERATORS[name],
    )
    num_passthrough = len(DOCUMENTS_SCHEMA) + len(CONFLICTING_COLUMNS)
    assert Counter(row[:num_passthrough] for row in rows) == Counter(
        (*row, *["untouched"] * len(CONFLICTING_COLUMNS)) for row in ROWS
    )
    assert [column_name.lower() for column_name, _ in dtypes].count(column) == 1
    first, second = (row[num_passthrough] for row in rows if row.text == DUPLICATE_TEXT)
    assert first == second != "untouched" and expected in (None, first)
    assert all(row[num_passthrough] is not None for row in rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows_with_same_schema(outcomes, name):
    assert outcomes[name, False].result() == (outcomes[name, True].result()[0], [])


def test_extraction_overwrites_text_column_and_handles_empty_input(spark):
    pages_df = table(spark, ROWS, DOCUMENTS_SCHEMA).withColumn(
        "html", F.concat(F.lit("<article><h1>Title</h1><p>"), "text")
    )
    model = train_default_extractor(pages=100)
    text_counts = Counter(
        row.text for row in extract_main_text(pages_df, model).collect()
    )
    assert (
        text_counts[f"Title\n{DUPLICATE_TEXT}"] == text_counts[""] == 2
        and text_counts[f"Title\n{generate_text(30_000, 'long')}"] == 1
    )
    assert extract_main_text(pages_df.limit(0), model).collect() == []
