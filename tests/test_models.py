"""Model tests, with predictions and forecasts evaluated on held-out dates."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from tests.compare import assert_same_rows, fetch_sql_rows
from tests.rows import (
    NOW,
    ago,
    make_inventory_df,
    listed,
    make_access_log_df,
    make_log_row,
)
from tierscope.operators.objects import current_objects
from tierscope.operators.requests import filter_by_time
from tierscope.plans.models import forecasts, jobs, read_prediction, read_profiles
from tierscope.sources.tables import TableCatalog

SEPTEMBER = date(2025, 9, 1)
FORECAST_START = date(2025, 9, 17)


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    """Train on the sample tables and return the predictions and the saved model's path."""
    output_dir = tmp_path_factory.mktemp("prediction")
    return (
        jobs.predict_object_reads(spark, sample_dir, str(output_dir)).toPandas(),
        f"{output_dir}/model",
    )


def test_predictions_beat_base_rate_on_holdout_month(trained):
    probabilities = trained[0].read_probability.to_numpy()
    labels = trained[0].was_read.to_numpy()
    area_under_curve = (
        np.sign(probabilities[labels][:, None] - probabilities[~labels]).mean() + 1
    ) / 2
    assert area_under_curve >= 0.75
    assert ((probabilities - labels) ** 2).mean() < labels.var()


def test_holdout_month_does_not_leak_into_predictions(
    spark, sample_dir, trained, tmp_path
):
    tables = TableCatalog(spark, sample_dir)
    history_df = filter_by_time(tables.log, before=SEPTEMBER).drop("request_ts")
    objects_df = current_objects(tables.inventory)
    predictions_df = read_prediction.predict_object_reads(
        objects_df, history_df, SEPTEMBER, f"{tmp_path}/m"
    )
    assert_same_rows(
        predictions_df,
        [(row.key, row.read_probability, False) for row in trained[0].itertuples()],
    )


def test_saved_model_reproduces_predictions(spark, sample_dir, trained):
    tables, (predictions, model_path) = TableCatalog(spark, sample_dir), trained
    scored_df = read_prediction.score_listing(
        current_objects(tables.inventory), tables.log, SEPTEMBER, model_path
    )
    assert_same_rows(scored_df, zip(predictions.key, predictions.read_probability))


def test_predicts_every_object_modified_before_cutoff(spark_at_scale, awkward_dir):
    predictions = jobs.predict_object_reads(spark_at_scale, awkward_dir).collect()
    labels_sql = """SELECT key, key IN (SELECT key FROM reads WHERE ts >= '2025-09-01' AND ts < '2025-10-01')
                  FROM objects WHERE lastmodified_ts < '2025-09-01'"""
    assert_same_rows(
        [(row.key, row.was_read) for row in predictions],
        fetch_sql_rows(awkward_dir, labels_sql),
    )
    assert all(0 <= row.read_probability <= 1 for row in predictions)


@pytest.mark.parametrize("age_days", [40, 400])
def test_model_trains_on_minimal_data(spark, tmp_path, age_days):
    objects_df = current_objects(
        make_inventory_df(spark, listed("a/x", None, ago(age_days)))
    )
    [row] = read_prediction.predict_object_reads(
        objects_df, make_access_log_df(spark), SEPTEMBER, f"{tmp_path}/m"
    ).collect()
    assert 0 <= row.read_probability <= 0.5 + 1e-9


def test_forecasts_beat_zero_and_seasonal_naive_baselines(spark, large_sample_dir):
    daily_reads_sql = "SELECT folder, ts::DATE, count(*) FROM key_reads JOIN key_paths USING (key) GROUP BY ALL"
    read_counts = {
        (folder, day): count
        for folder, day, count in fetch_sql_rows(large_sample_dir, daily_reads_sql)
    }
    rows = jobs.forecast_folder_reads(spark, large_sample_dir).collect()
    known_folders = {folder for folder, day in read_counts if day < FORECAST_START}
    forecast_dates = [FORECAST_START + timedelta(days=offset) for offset in range(14)]
    assert_same_rows(
        [(row.folder, row.read_date, row.actual_reads) for row in rows],
        [
            (folder, day, read_counts.get((folder, day), 0))
            for folder in known_folders
            for day in forecast_dates
        ],
    )
    baseline_dates = {
        day: FORECAST_START + timedelta(days=offset % 7 - 7)
        for offset, day in enumerate(forecast_dates)
    }
    abs_error = sum(abs(row.forecast_reads - row.actual_reads) for row in rows)
    assert abs_error < sum(row.actual_reads for row in rows)
    assert abs_error < sum(
        abs(
            read_counts.get((row.folder, baseline_dates[row.read_date]), 0)
            - row.actual_reads
        )
        for row in rows
    )


def test_forecast_ignores_outliers_and_holdout_dates(spark):
    steady_rows = [
        make_log_row("a/b/x", ago(days)) for days in range(15, 100) for _ in range(2)
    ]
    noise_rows = [
        make_log_row("a/b/x", ago(16)),
        make_log_row("a/b/x", ago(14)),
    ] * 50 + [make_log_row("a/b/x", None), make_log_row("new/x")]
    forecast_df = forecasts.forecast_folder_reads(
        make_access_log_df(spark, *steady_rows, *noise_rows), FORECAST_START, days=2
    )
    assert_same_rows(
        forecast_df,
        [("a/b", FORECAST_START, 2.0, 50), ("a/b", date(2025, 9, 18), 2.0, 0)],
    )


def test_clusters_are_compact_and_converged(spark, large_sample_dir):
    folders = jobs.cluster_folder_read_profiles(spark, large_sample_dir).toPandas()
    points = folders[list(read_profiles.SHARE_COLUMNS)]
    centroids = points.groupby(folders.cluster).mean().to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert sorted(set(folders.cluster)) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[folders.index, folders.cluster].sum()
        <= ((points - points.mean()) ** 2).to_numpy().sum() / 2
    )
    assert (squared_distances.argmin(axis=1) == folders.cluster).mean() >= 0.95


def test_cluster_ids_are_ordered_from_declining_to_growing_reads(spark):
    read_ages = {
        "fading": [70, 80],
        "also fading": [75],
        "steady": [20, 50],
        "rising": [-3, 1],
        "too old": [91],
    }
    log_df = make_access_log_df(
        spark,
        make_log_row("-"),
        *[
            make_log_row(f"{folder}/x", ago(age))
            for folder, ages in read_ages.items()
            for age in ages
        ],
    )
    expected = [
        ("fading", 0, 0, 0, 0, 0, 0, 0),
        ("also fading", 0, 0, 0, 0, 0, 0, 0),
        ("steady", 0, 0, 0, 0.5, 0.5, 1, 1),
        ("rising", 1, 1, 1, 1, 1, 1, 2),
    ]
    assert sorted(
        read_profiles.cluster_folder_read_profiles(log_df, NOW).collect()
    ) == sorted(expected)
