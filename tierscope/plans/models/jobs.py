"""Jobs that run the models on a table directory. Read predictions are backtested against the most recent days."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierscope.functions.times import REPORTING_TIME, days_before
from tierscope.operators.objects import current_objects
from tierscope.plans.models import forecasts, read_prediction, read_profiles
from tierscope.sources.tables import TableCatalog
from tierscope.sources.workspace import resolve_output_dir


def predict_object_reads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORTING_TIME,
) -> DataFrame:
    """Predict each object's read probability for the last 30 days from earlier data. Save the model to `model`."""
    tables = TableCatalog(spark, data_dir)
    model_path = (
        f"{resolve_output_dir(spark, output_dir, 'predict_object_reads')}/model"
    )
    cutoff = as_of.date() - read_prediction.HORIZON
    return read_prediction.predict_object_reads(
        current_objects(tables.inventory), tables.log, cutoff, model_path
    )


def forecast_folder_reads(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Backtest each folder's daily read forecast against the actual reads of the last two weeks."""
    start_date = days_before(as_of, forecasts.FORECAST_DAYS).date()
    return forecasts.forecast_folder_reads(
        TableCatalog(spark, data_dir).log, start_date
    )


def forecast_prefix_storage(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return each prefix's growth trend and its forecast size and storage cost 90 days ahead."""
    return forecasts.forecast_prefix_storage(
        TableCatalog(spark, data_dir).inventory, as_of
    )


def cluster_folder_read_profiles(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Group folders into five clusters, ordered from declining to increasing read activity."""
    return read_profiles.cluster_folder_read_profiles(
        TableCatalog(spark, data_dir).log, as_of
    )
