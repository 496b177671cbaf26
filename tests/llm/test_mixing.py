"""Test source mixing: hand-computed targets, exact word budgets, and consistency between the output and its plan."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_documents_df,
    generate_text,
    table,
    split_words,
)
from tierscope.llm import jobs
from tierscope.llm.mixing import mix_sources, plan_mix, assign_cyclic_weights


def make_weights_df(spark, *rows):
    return table(spark, rows, {"source": pa.string(), "weight": pa.float64()})


def collect_targets(plan_df) -> dict:
    return dict(plan_df.select("source", "target").distinct().collect())


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark_at_scale):
    sorted_sources = [
        "",
        "B",
        "a",
        "a1",
        "a10",
        "a2",
        *[f"s{i}" for i in range(10, 40)],
        "￮",
        "😀",
        None,
    ]
    documents_df = make_documents_df(
        spark_at_scale,
        ["text"] * 2 * len(sorted_sources),
        sources=sorted_sources[::-1] * 2,
    )
    assert dict(assign_cyclic_weights(documents_df, (3, 1, 2)).collect()) == dict(
        zip(sorted_sources, [3, 1, 2] * 13)
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    documents_df = make_documents_df(
        spark,
        [generate_text(size, size) for size in (10, 25, 165)],
        sources=["a", None, "c"],
    )
    weights_df = make_weights_df(spark, ("a", 3), (None, 1), ("c", 2))
    # With a 300-word budget, the first source is capped at 20, then the second is capped at 50.
    assert collect_targets(plan_mix(documents_df, weights_df, 1.5, 2)) == pytest.approx(
        {"a": 20, None: 50, "c": 230}
    )
    assert collect_targets(plan_mix(documents_df, weights_df, 5, 2)) == {
        "a": 20,
        None: 50,
        "c": 330,
    }
    assert collect_targets(
        plan_mix(documents_df, make_weights_df(spark, ("a", -1), ("c", 1)), 0.5)
    ) == {"a": 0, None: 0, "c": 100}


@pytest.mark.parametrize("volume", [0.3, 1.5])
def test_each_source_meets_budget_regardless_of_partitioning(spark, volume):
    texts = [generate_text(1 + i % 37, i) for i in range(300)] + EDGE_CASE_TEXTS
    sources = [["hot", "hot", "warm", "cold", None][i % 5] for i in range(len(texts))]

    def build_plan(session):
        documents_df = make_documents_df(session, texts, sources=sources).repartition(
            "n_chars"
        )
        return plan_mix(
            documents_df, assign_cyclic_weights(documents_df, (3, 1, 2)), volume, 2
        )

    plan_df = build_plan(spark)
    rows = plan_df.collect()
    assert sum(collect_targets(plan_df).values()) == pytest.approx(
        volume * sum(len(split_words(text)) for text in texts)
    )
    for source, target in collect_targets(plan_df).items():
        source_rows = [row for row in rows if row.source == source and row.size]
        epochs = {row.taken // row.size for row in source_rows}
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert (
            max(epochs) <= min(min(epochs) + 1, 2)
            and sum(row.taken % row.size > 0 for row in source_rows) <= 1
        )
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    assert collect_ordered_by_id(
        build_plan(other_session), "taken"
    ) == collect_ordered_by_id(plan_df, "taken")


def test_mix_emits_text_prefixes_with_planned_word_counts(spark):
    texts = [
        f" {generate_text(9, i)}\n\t{generate_text(i, -i)} " for i in range(40)
    ] + EDGE_CASE_TEXTS
    documents_df = make_documents_df(spark, texts, sources=["a", "b"] * 24)
    weights_df = make_weights_df(spark, ("a", 1), ("b", 3.3))
    mixed_rows = mix_sources(documents_df, weights_df, 1.5, 3).collect()
    word_counts = Counter()
    for row in mixed_rows:
        assert (
            texts[row.doc_id].startswith(row.text)
            and len(split_words(row.text)) == row.n_words > 0
        )
        word_counts[row.doc_id] += row.n_words
    assert [
        word_counts[doc_id] for doc_id in range(len(texts))
    ] == collect_ordered_by_id(plan_mix(documents_df, weights_df, 1.5, 3), "taken")
    assert {row.epoch for row in mixed_rows} == {0, 1, 2} and len(
        {(row.doc_id, row.epoch) for row in mixed_rows}
    ) == len(mixed_rows)


@pytest.mark.parametrize(
    "texts",
    [[], [*EDGE_CASE_TEXTS, *[generate_text(5 + i % 9, i % 9) for i in range(30)]]],
)
def test_plan_without_text_matches_full_plan_and_prunes_text_column(
    spark, tmp_path, texts
):
    make_documents_df(
        spark, texts, ids=[i % 3 or None for i in range(len(texts))]
    ).write.parquet(f"{tmp_path}/corpus")
    documents_df = spark.read.parquet(f"{tmp_path}/corpus")
    full_df, pruned_df = (
        plan_mix(
            documents_df, make_weights_df(spark, ("web", 1)), 1.5, 2, with_text=flag
        )
        for flag in (True, False)
    )
    assert pruned_df.columns == full_df.drop("text").columns
    assert Counter(pruned_df.collect()) == Counter(full_df.drop("text").collect())
    assert "regexp_extract_all" in get_physical_plan(
        full_df
    ) and "regexp_extract_all" not in get_physical_plan(pruned_df)


def test_job_upsamples_corpus_to_150_percent_without_python_udfs(spark, sample_dir):
    plan_df = jobs.source_mix(spark, sample_dir)
    sampled_words, corpus_words = (
        sum(collect_ordered_by_id(plan_df, column)) for column in ("taken", "size")
    )
    assert sampled_words == pytest.approx(
        1.5 * corpus_words, abs=len(collect_targets(plan_df)) / 2
    )
    assert "Python" not in get_physical_plan(
        plan_df
    ) and "SinglePartition" not in get_physical_plan(plan_df)
