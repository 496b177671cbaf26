"""Jobs that run the operators on a directory of Parquet tables: `documents`, `labels`, `pages` and `benchmark`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.llm import (
    decontamination,
    jaccard_join,
    main_text,
    mixing,
    quality_rules,
    rule_ensemble,
    toxicity,
)
from tierscope.llm.lm_scoring import score_with_language_model
from tierscope.llm.measures import TextMetrics
from tierscope.llm.repeats import remove_repeats
from tierscope.sources.tables import TableCatalog

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME, MAX_EPOCHS = 1.5, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(TableCatalog(spark, data_dir).path(name))


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity, holding out one of seven folds from training."""
    held_out = _in_fold(2, 7)
    scored = score_with_language_model(
        read_table(spark, data_dir, "documents"), learn_from=~held_out
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scored.select("doc_id", held_out.alias("held_out"), *metric_cols)


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and return per-document removal stats and a hash of the remainder."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    removed_bytes = F.aggregate(
        "removed_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return cleaned.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assessed = quality_rules.assess_quality(
        read_table(spark, data_dir, "documents"), counts=count_cols
    )
    metrics = TextMetrics.from_columns(count_cols)
    base_failed = quality_rules.TOO_SHORT.rejects(
        metrics
    ) | quality_rules.REPETITIVE.rejects(metrics)
    return assessed.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )


def _train_and_classify(
    spark: SparkSession,
    data_dir: str,
    label_col: str,
    train_fn: Callable,
    score_fn: Callable,
    cutoff: float,
) -> DataFrame:
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )
    predicted = (F.col("score") >= cutoff).cast("int").alias("predicted")
    return score_fn(documents, train_fn(documents, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality with a rule ensemble, holding out 20% of labels."""
    train_fn = rule_ensemble.train_quality_classifier
    score_fn = rule_ensemble.score_quality
    return _train_and_classify(
        spark, data_dir, "quality", train_fn, score_fn, cutoff=0.3
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out 20% of labels from training."""
    train_fn = toxicity.train_toxicity_classifier
    score_fn = toxicity.score_toxicity
    return _train_and_classify(spark, data_dir, "toxic", train_fn, score_fn, cutoff=0.5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = main_text.extract_main_text(
        read_table(spark, data_dir, "pages"), main_text.train_default_extractor()
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words each document contributes to a mix 1.5 times the corpus size, capped at two epochs."""
    documents = read_table(spark, data_dir, "documents")
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    mix_plan = mixing.plan_mix(
        documents, weights, MIX_VOLUME, MAX_EPOCHS, with_text=False
    )
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.9."""
    config = jaccard_join.SimilarityConfig(shingle_words=3, threshold=0.9)
    grouped = jaccard_join.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), config
    )
    return grouped.select("doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched item count and maximum passage similarity."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_contamination(documents, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("bigint").alias("n_items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


JOBS = (
    language_model_scores,
    repeat_removal,
    quality_verdicts,
    quality_scores,
    toxicity_scores,
    page_texts,
    source_mix,
    near_duplicates,
    benchmark_leaks,
)
