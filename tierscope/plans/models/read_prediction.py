"""Predict the probability that an object is read in the next 30 days, so that only cold objects are archived.

A logistic regression is trained on one month of labels, with features from the preceding reads. Features
use only data before a `cutoff` date, so training, evaluation and inference share the same code.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.functions.keys import folder
from tierscope.functions.numbers import coalesce_zero
from tierscope.functions.times import MONTH_DAYS, QUARTER_DAYS, to_calendar_date
from tierscope.operators.joins import lookup_join
from tierscope.operators.requests import reads_in_period
from tierscope.sources.workspace import materialize

HORIZON = timedelta(days=MONTH_DAYS)

# Log-transform counts so that a single hot object or folder does not dominate the feature scale.
FEATURES = {
    "days_read_7d": "ln(1 + days_read_7d)",
    "days_read_30d": "ln(1 + days_read_30d)",
    "days_read_90d": "ln(1 + days_read_90d)",
    "reads_90d": "ln(1 + reads_90d)",
    "idle_days": "ln(idle_days)",
    "age_days": "ln(age_days)",
    "is_new": f"IF(age_days <= {MONTH_DAYS}, 1D, 0D)",
    "size": "ln(1 + coalesce(size, 0))",
    "folder_objects": "ln(folder_objects)",
    "folder_read_7d": "ln((folder_read_7d + 0.5D) / (folder_objects - folder_read_7d + 1))",
    "folder_read_30d": "ln((folder_read_30d + 0.5D) / (folder_objects - folder_read_30d + 1))",
    "folder_read_90d": "ln((folder_read_90d + 0.5D) / (folder_objects - folder_read_90d + 1))",
    "folder_days_read": "ln((folder_days_read + 0.5D) / folder_objects)",
}
_LOOKBACK_DAYS = (7, MONTH_DAYS, QUARTER_DAYS)


def daily_reads(log: DataFrame, since: date, before: date) -> DataFrame:
    """Return `read_count` per `key` and `read_date`, with the same columns as the stored daily read counts."""
    grouped_reads = reads_in_period(log, since, before).groupBy(
        "key", to_calendar_date("request_ts").alias("read_date")
    )
    return grouped_reads.agg(F.count("*").alias("read_count"))


def _build_read_histories(
    objects: DataFrame, daily_counts: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Aggregate prior reads and compute the `was_read` label for the objects that existed at each `cutoff`."""
    exploded_cutoffs = F.explode(F.lit(list(cutoffs)))
    days_back = F.datediff("cutoff", "read_date")
    read_stats = (
        daily_counts.withColumn("cutoff", exploded_cutoffs)
        .groupBy("key", "cutoff")
        .agg(
            *[
                F.count_if(days_back.between(1, days)).alias(f"days_read_{days}d")
                for days in _LOOKBACK_DAYS
            ],
            F.sum(
                F.when(days_back.between(1, QUARTER_DAYS), F.col("read_count"))
            ).alias("reads_90d"),
            F.min(F.when(days_back.between(1, QUARTER_DAYS), days_back)).alias(
                "idle_days"
            ),
            F.bool_or(days_back.between(1 - HORIZON.days, 0)).alias("was_read"),
        )
    )
    objects_with_age = objects.withColumn("cutoff", exploded_cutoffs).withColumn(
        "age_days", F.datediff("cutoff", to_calendar_date("lastmodified_ts"))
    )
    return (
        objects_with_age.filter("age_days > 0")
        .join(read_stats, ["key", "cutoff"], "left")
        .select(
            "cutoff",
            "key",
            folder(),
            "size",
            "age_days",
            F.coalesce("idle_days", F.lit(2 * QUARTER_DAYS)).alias("idle_days"),
            *[
                coalesce_zero(name).alias(name)
                for name in (
                    "reads_90d",
                    *[f"days_read_{days}d" for days in _LOOKBACK_DAYS],
                )
            ],
            F.coalesce("was_read", F.lit(False)).alias("was_read"),
        )
    )


def build_examples(
    objects: DataFrame, daily_counts: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Build features for the objects that existed at each `cutoff`. `was_read` marks a read within the horizon."""
    histories = materialize(_build_read_histories(objects, daily_counts, cutoffs))
    folder_stats = histories.groupBy("cutoff", "folder").agg(
        F.count("*").alias("folder_objects"),
        F.sum("days_read_30d").alias("folder_days_read"),
        *[
            F.count_if(F.col(f"days_read_{days}d") > 0).alias(f"folder_read_{days}d")
            for days in _LOOKBACK_DAYS
        ],
    )
    features = [f"{sql} AS {name}" for name, sql in FEATURES.items()]
    return lookup_join(histories, folder_stats, ["cutoff", "folder"]).selectExpr(
        "cutoff", "key", "was_read", *features
    )


def train_model(examples: DataFrame) -> PipelineModel:
    """Fit the model by iteratively reweighted least squares (IRLS), which takes about six passes over the data.

    One all-zero example per class acts as a prior, so fitting also works on empty or single-class data.
    """
    labelled = examples.select(
        *FEATURES, F.col("was_read").cast("double").alias("label")
    )
    zero_features = [f"0D AS {name}" for name in FEATURES]
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        *zero_features, "double(id) AS label"
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial", regParam=0.02, tol=1e-3, predictionCol="read_probability"
        ),
    ]
    return Pipeline(stages=stages).fit(labelled.unionByName(prior))


def predict_object_reads(
    objects: DataFrame, log: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Train on the 30 days before `cutoff`, save the model to a new directory, and score the following 30 days."""
    training_cutoff = cutoff - HORIZON
    daily_counts = daily_reads(
        log, training_cutoff - timedelta(days=QUARTER_DAYS), cutoff + HORIZON
    )
    examples = build_examples(objects, daily_counts, [training_cutoff, cutoff])
    model = train_model(examples.filter(F.col("cutoff") == training_cutoff))
    model.save(model_path)
    return model.transform(examples.filter(F.col("cutoff") == cutoff)).select(
        "key", "read_probability", "was_read"
    )


def score_listing(
    objects: DataFrame, log: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Score a later inventory with a saved model, returning read probabilities for the 30 days from `cutoff`."""
    daily_counts = daily_reads(log, cutoff - timedelta(days=QUARTER_DAYS), cutoff)
    predictions = PipelineModel.load(model_path).transform(
        build_examples(objects, daily_counts, [cutoff])
    )
    return predictions.select("key", "read_probability")
