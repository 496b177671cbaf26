"""Quality filtering with short-circuit rule evaluation, ordered by rejections per unit cost.

The rules compile to a single CASE expression, so evaluation stops at the first rule that rejects a document.
Rule order is chosen by profiling a sample and affects only performance: a document is kept if and only if
no rule rejects it. Everything runs as Spark expressions, in a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.llm.documents import text_or_empty, unpack_document, pack_document
from tierscope.llm.measures import TextMetrics, bind_once, with_counts, extract_words

SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that rejects a document when true. A null result counts as a pass."""

    name: str
    rejects: Callable[[TextMetrics], Column]


TOO_SHORT = QualityRule("too_short", lambda metrics: metrics["n_words"] < 20)
REPETITIVE = QualityRule(
    "repetitive",
    lambda metrics: 100 * metrics["n_repeat_words"] > 30 * metrics["n_words"],
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule(
        "full_of_symbols", lambda metrics: metrics.ratio("n_symbols", "n_words") > 0.1
    ),
    QualityRule(
        "repeated_lines", lambda metrics: metrics.ratio("n_dup_lines", "n_lines") > 0.5
    ),
    QualityRule(
        "odd_word_length",
        lambda metrics: bind_once(
            metrics.ratio("word_chars", "n_words"), lambda mean: ~mean.between(2, 15)
        ),
    ),
    QualityRule(
        "shouting", lambda metrics: metrics.ratio("n_capitals", "word_chars") > 0.4
    ),
    QualityRule(
        "mostly_digits", lambda metrics: metrics.ratio("n_digits", "word_chars") > 0.5
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: each rule's cost in nanoseconds per document, and document counts by set of failed rules."""

    costs: Mapping[str, float]
    failures: Mapping[frozenset[str], int]

    def rejections(self, name: str, preceding: Sequence[str] = ()) -> int:
        """Count the sampled documents that pass all `preceding` rules but fail the rule `name`."""
        return sum(
            count
            for failed, count in self.failures.items()
            if name in failed and failed.isdisjoint(preceding)
        )

    def order(self, rules: Sequence[QualityRule]) -> list[QualityRule]:
        """Order rules greedily by marginal rejections per unit cost, breaking ties by lower cost, then input order."""
        remaining, ordered = list(rules), []

        def score_rule(rule: QualityRule) -> tuple[float, float]:
            cost = max(self.costs.get(rule.name, 0), 1)
            return (
                self.rejections(rule.name, [previous.name for previous in ordered])
                / cost,
                -cost,
            )

        while remaining:
            ordered.append(max(remaining, key=score_rule))
            remaining.remove(ordered[-1])
        return ordered


def _with_text_metrics(
    documents: DataFrame, counts: Sequence[str]
) -> tuple[DataFrame, TextMetrics]:
    return with_counts(
        pack_document(documents, text=text_or_empty()), counts
    ), TextMetrics.from_columns(counts)


def profile_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    counts: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> RuleProfile:
    """Run every rule on about `sample_rows` documents, timing each evaluation on the executor.

    `counts` lists the metrics that will be computed for all documents anyway, so they are excluded from rule costs.
    """
    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    sample_df, metrics = _with_text_metrics(documents.sample(fraction, seed=0), counts)
    nano_time = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast(
        "bigint"
    )
    trials = [
        F.struct(
            nano_time.alias("began"),
            F.when(rule.rejects(metrics), rule.name).alias("failed"),
            nano_time.alias("ended"),
        )
        for rule in rules
    ]
    trials_col = F.col("trials")
    elapsed_ns = [
        F.sum(trials_col[i].ended - trials_col[i].began) for i in range(len(rules))
    ]
    trials_df = sample_df.select(F.array(*trials).alias("trials"))
    # Collects at most one row per sampled document.
    outcomes = (
        trials_df.groupBy(F.array_compact(trials_col.failed))
        .agg(F.count("*"), F.array(*elapsed_ns))
        .collect()
    )
    sample_size = max(sum(count for _, count, _ in outcomes), 1)
    costs = {
        rule.name: sum(durations[i] for *_, durations in outcomes) / sample_size
        for i, rule in enumerate(rules)
    }
    return RuleProfile(
        costs, {frozenset(failed): count for failed, count, _ in outcomes}
    )


def first_failed_rule(rules: Sequence[QualityRule], metrics: TextMetrics) -> Column:
    """Return the name of the first failed rule, or null, without evaluating later rules. `rules` must not be empty."""
    case_expr = F.when(rules[0].rejects(metrics), rules[0].name)
    for rule in rules[1:]:
        case_expr = case_expr.when(rule.rejects(metrics), rule.name)
    return case_expr


def assess_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    counts: Sequence[str] = (),
) -> DataFrame:
    """Add the columns `kept`, `failed_rule` and the requested `counts` (see `measures.COUNT_EXPRESSIONS`).

    If a document fails several rules, `failed_rule` is the first in evaluation order. All counts are 0 for
    empty text, which the default rules reject as too short. Duplicate rows get the same result.
    """
    ordered_rules = profile_rules(documents, rules, counts).order(rules)
    df, metrics = _with_text_metrics(documents, counts)
    assessed_df = df.withColumn(
        "failed_rule", first_failed_rule(ordered_rules, metrics)
    )
    return unpack_document(
        assessed_df, *counts, "failed_rule", kept=F.col("failed_rule").isNull()
    )


def drop_low_quality(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows that `assess_quality` would mark as `kept`, with their columns unchanged."""
    ordered_rules = profile_rules(documents, rules).order(rules)
    text = text_or_empty()
    return documents.filter(
        bind_once(
            extract_words(text),
            lambda words: first_failed_rule(ordered_rules, TextMetrics(text, words)),
        ).isNull()
    )
