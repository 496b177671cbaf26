"""Build a training mix: quality filtering, near-deduplication, substring deduplication, decontamination, mixing.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.llm.decontamination import drop_contaminated
from tierscope.llm.jaccard_join import drop_near_duplicates
from tierscope.llm.jobs import MAX_EPOCHS, MIX_VOLUME, SOURCE_WEIGHTS, read_table
from tierscope.llm.mixing import mix_sources, assign_cyclic_weights
from tierscope.llm.quality_rules import drop_low_quality
from tierscope.llm.repeats import drop_repeats
from tierscope.sources.files import HadoopFileSystem
from tierscope.sources.workspace import resolve_output_dir


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts are dropped."""
    return drop_low_quality(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, dropping documents that lose all their words."""
    return _recompute_n_chars(drop_repeats(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per occurrence of a document in the mix, with its `epoch` and `n_words`.

    Documents with no words are excluded.
    """
    return _recompute_n_chars(
        mix_sources(
            docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS
        )
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table. Each stage writes Parquet for the next one to read.

    Output goes to `output_dir`, or to a new shared directory by default. Rerunning with the same
    `output_dir` resumes after the last completed stage.
    """
    base_dir = resolve_output_dir(spark, output_dir, "corpus")
    fs = HadoopFileSystem(spark, base_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        # Use one directory per attempt so partial output from an interrupted run is never read and cannot block a retry.
        attempt_count = len(fs.names(f"{base_dir}/{name}"))
        path = f"{base_dir}/{name}/attempt-{attempt_count}"
        if not fs.is_file(f"{path}/_SUCCESS"):
            path = f"{base_dir}/{name}/attempt-{attempt_count + 1}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
