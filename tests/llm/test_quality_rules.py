"""Test text metrics, rule ordering, and the verdicts of the quality rule cascade."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import get_physical_plan
from tests.llm.corpus import (
    assert_matches_documents_sql,
    collect_ordered_by_id,
    make_documents_df,
    generate_text,
)
from tierscope.llm import jobs
from tierscope.llm.measures import TextMetrics, with_counts
from tierscope.llm.quality_rules import (
    REPETITIVE,
    TOO_SHORT,
    QualityRule,
    RuleProfile,
    assess_quality,
    drop_low_quality,
    first_failed_rule,
    profile_rules,
)
from tierscope.llm.statements import QUALITY_VERDICTS


def make_numbered_words(count: int, prefix: str = "word") -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_counts_match_hand_computed_values(spark):
    texts = [
        "é#  b\n\n \né#  b\né# b\n \n",
        "a " * 8,
        "a " * 9,
        f"{make_numbered_words(9)} x {make_numbered_words(8)} y {make_numbered_words(7)}",
        None,
    ]
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assessed_df = (
        assess_quality(make_documents_df(spark, texts), counts=count_columns)
        .orderBy("doc_id")
        .select(*count_columns)
    )
    expected = [
        (6, 9, 3, 1, 0),
        (8, 8, 0, 0, 0),
        (9, 9, 0, 0, 9),
        (26, 122, 0, 0, 16),
        (0, 0, 0, 0, 0),
    ]
    assert assessed_df.collect() == expected


def test_thresholds_are_exact_and_long_texts_are_not_truncated(spark):
    repeated_phrase = (
        f"{make_numbered_words(15, 'again')} {make_numbered_words(15, 'again')}"
    )
    long_text = generate_text(60_000, 1)
    boundary_texts = [
        make_numbered_words(19),
        make_numbered_words(20),
        f"{make_numbered_words(70)} {repeated_phrase}",
        f"{make_numbered_words(69)} {repeated_phrase}",
    ]
    documents_df = make_documents_df(
        spark, [*boundary_texts, long_text, long_text + " ho" * 30_000]
    )
    failed_rules = collect_ordered_by_id(assess_quality(documents_df), "failed_rule")
    assert failed_rules == ["too_short", None, None, "repetitive", None, "repetitive"]
    assert collect_ordered_by_id(drop_low_quality(documents_df), "doc_id") == [1, 2, 4]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [
        QualityRule(name, lambda metrics: F.lit(False))
        for name in ("idle", "slow", "shadowed", "quick")
    ]
    profile = RuleProfile(
        costs={"idle": 30, "slow": 100, "shadowed": 12, "quick": 10},
        failures={
            frozenset(): 50,
            frozenset({"quick", "shadowed"}): 20,
            frozenset({"slow"}): 30,
        },
    )
    assert [rule.name for rule in profile.order(rules)] == [
        "quick",
        "slow",
        "shadowed",
        "idle",
    ]


def test_profile_rules_measures_costs_and_rejections(spark):
    documents_df = make_documents_df(
        spark,
        ["too short"] * 30 + ["ho " * 2_000] * 30 + [generate_text(2_000, 1)] * 40,
    )
    profile = profile_rules(documents_df, [REPETITIVE, TOO_SHORT])
    assert profile.rejections("too_short") == profile.rejections("repetitive") == 30
    assert profile.order([REPETITIVE, TOO_SHORT]) == [TOO_SHORT, REPETITIVE]


def test_cascade_short_circuits_on_first_failed_rule(spark):
    cascade = first_failed_rule(
        [TOO_SHORT, QualityRule("fails", lambda metrics: 1 / metrics["n_words"] > 1)],
        TextMetrics.from_columns(),
    )
    metrics_df = with_counts(
        make_documents_df(spark, ["", make_numbered_words(30)]).repartition(2), []
    )
    assert collect_ordered_by_id(
        metrics_df.withColumn("failed", cascade), "failed"
    ) == ["too_short", None]


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_job_matches_reference_sql_without_python_udfs_or_shuffle(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    verdicts_df = jobs.quality_verdicts(spark, data_dir)
    assert not any(
        node in get_physical_plan(verdicts_df)
        for node in ("Python", "Arrow", "Exchange")
    )
    assert_matches_documents_sql(
        verdicts_df, jobs.read_table(spark, data_dir, "documents"), QUALITY_VERDICTS
    )
