"""Test each rule of the prefix cost report in isolation on handwritten rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import SparkRuntimeException

from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.rows import (
    GIB,
    NOW,
    ago,
    make_inventory_df,
    listed,
    make_access_log_df,
    make_log_row,
)
from tierscope import prefix_cost_report, register_report
from tierscope.functions.prices import StorageClass
from tierscope.operators.objects import current_objects
from tierscope.plans.report import jobs, variations
from tierscope.plans.report.details import object_prefixes
from tierscope.specifications import load_specifications

WINDOWS = (1, 7, 14, 21, 30, 60, 90)
COLD_CLASS_NAMES = (
    "standard_ia",
    "glacier_deep_archive",
    "glacier_flexible_retrieval",
    "glacier_instant_retrieval",
)


def build_report(spark, inventory_rows, log_rows=(), **options):
    return prefix_cost_report(
        make_inventory_df(spark, *inventory_rows),
        make_access_log_df(spark, *log_rows),
        NOW,
        **options,
    )


def test_column_names_and_order(spark):
    expected = [
        *("prefix", "prefix_level", "inv_total_bytes", "inv_total_gb"),
        *(
            "first_s3_logs_date",
            "latest_s3_logs_date",
            "first_s3_inventory_date",
            "latest_s3_inventory_date",
        ),
        *[f"inv_total_dollar_{name}" for name in ("standard", *COLD_CLASS_NAMES)],
        *[f"op_{metric}_{days}d" for days in WINDOWS for metric in ("count", "bytes")],
        *[
            f"op_{metric}_{days}d_dollar_{name}"
            for days in WINDOWS
            for name in COLD_CLASS_NAMES
            for metric in ("bytes", "count")
        ],
    ]
    assert build_report(spark, []).columns == expected
    assert len(expected) == 83


def test_costs_match_exact_float_values(spark):
    row = build_report(
        spark, [listed("a/x", 1_000 * GIB)], [make_log_row("a/x")] * 3
    ).first()
    assert [
        row[f"inv_total_dollar_{name}"] for name in ("standard", *COLD_CLASS_NAMES)
    ] == [1_000 * rate for rate in (0.022, 0.0128, 0.00128, 0.00376, 0.0041)]
    assert [row[f"op_bytes_7d_dollar_{name}"] for name in COLD_CLASS_NAMES] == [
        3_000 * rate for rate in (0.01, 0.02, 0.01, 0.03)
    ]
    billing_units = 3 / 10_000
    assert [row[f"op_count_7d_dollar_{name}"] for name in COLD_CLASS_NAMES] == [
        billing_units * 0.01,
        billing_units + billing_units * 0.01,
        billing_units * 0.5 + billing_units * 0.01,
        billing_units * 0.1,
    ]


def test_current_objects_selects_latest_live_row_per_key(spark):
    inventory_df = make_inventory_df(
        spark,
        listed("tie", 99, ago(3)),
        listed("tie", 20, ago(2)),
        listed("tie", 15, ago(2), bucket="other"),
        listed("tie", 77, ago(1), islatest="false"),
        listed("tie", None, ago(0), isdeletemarker="true"),
        listed("newest has no size", 5, ago(2)),
        listed("newest has no size", "", ago(1)),
        listed("no time", 5, None),
        listed("offset", 1, "2025-07-01T23:30:00+05:00"),
        listed("offset", 2, "2025-07-01T20:00:00Z"),
        listed("upper-case flag", islatest="TRUE"),
        listed(None),
    )
    expected = [
        ("tie", 20, ago(2)),
        ("newest has no size", None, ago(1)),
        ("no time", None, None),
        ("offset", 2, datetime(2025, 7, 1, 20)),
    ]
    assert_same_rows(current_objects(inventory_df), expected)


def test_object_prefixes_expands_keys_by_level(spark):
    prefixes_by_key = {
        "a/b/c.txt": ["a", "a/b"],
        "a/b/": ["a", "a/b"],
        "a": ["a"],
        "": [""],
        "//a": ["", "/"],
        "1/2/3/4/5/6/7/f": ["1", "1/2", "1/2/3", "1/2/3/4", "1/2/3/4/5"],
    }
    result_df = object_prefixes(
        make_inventory_df(spark, *map(listed, prefixes_by_key))
    ).select("key", "prefix_level", "prefix")
    assert_same_rows(
        result_df,
        [
            (key, *level_and_prefix)
            for key, prefixes in prefixes_by_key.items()
            for level_and_prefix in enumerate(prefixes, 1)
        ],
    )


def test_counts_only_get_requests_for_inventory_keys_as_reads(spark):
    counted_rows = [
        make_log_row("a/x", operation="REST.COPY.OBJECT_GET"),
        make_log_row("a/x", operation="rest.get.acl"),
        make_log_row("a/x", httpstatus="404", bucket_name="other"),
        make_log_row("a/x", ago(-400)),
    ]
    ignored_rows = [
        make_log_row("a/x", operation="REST.HEAD.OBJECT"),
        make_log_row("a/x", "not a time"),
        *[make_log_row(key) for key in ("a/X", "a/unlisted", "", "-", None)],
    ]
    result_df = build_report(
        spark,
        [listed("a/x", 7), listed("", 1)],
        counted_rows + ignored_rows,
        min_dollars=0,
    )
    assert_same_rows(
        result_df.select(
            "prefix",
            "op_count_90d",
            "op_bytes_90d",
            "first_s3_logs_date",
            "latest_s3_logs_date",
        ),
        [("a", 4, 28, "2025-09-30", "2026-11-05"), ("", 0, 0, None, None)],
    )


def test_window_start_is_inclusive(spark):
    log_rows = [
        make_log_row("a/x", ago(days, seconds=seconds))
        for days in WINDOWS
        for seconds in (0, 1)
    ]
    row = build_report(spark, [listed("a/x")], log_rows, min_dollars=0).first()
    assert [row[f"op_count_{days}d"] for days in WINDOWS] == [1, 3, 5, 7, 9, 11, 13]


def test_cost_threshold_and_sort_order(spark):
    threshold_bytes = int(10 / 0.022 * GIB) + 1
    sizes = {
        "b/x": threshold_bytes,
        "a/x": threshold_bytes,
        "c/x": 2 * threshold_bytes,
        "d/x": threshold_bytes - 1,
        "e/x": None,
    }
    result_df = build_report(spark, [listed(key, size) for key, size in sizes.items()])
    assert [row.prefix for row in result_df.collect()] == ["c", "a", "b"]


def test_custom_windows_max_level_and_storage_classes(spark):
    classes = [
        StorageClass("disk", "DISK", 1.0),
        StorageClass("tape", "TAPE", 0.5, retrieval_per_gib=2.0),
    ]
    inventory_rows = [listed("a/b/c", 10 * GIB)]
    log_rows = [make_log_row("a/b/c", ago(100))]
    result_df = build_report(
        spark, inventory_rows, log_rows, windows=[365], max_level=1, classes=classes
    )
    assert_same_rows(
        result_df.select(
            "prefix", "inv_total_dollar_tape", "op_bytes_365d_dollar_tape"
        ),
        [("a", 5.0, 20.0)],
    )


@pytest.mark.parametrize(
    ("listing", "log", "column"),
    [
        ([listed("a/x", "1.5")], [], "size"),
        ([listed("a/x", 1, "yesterday")], [], "lastmodifieddate"),
        ([listed("a/x")], [make_log_row("a/x", "noon")], "requestdatetime"),
    ],
)
def test_strict_mode_raises_on_invalid_value(spark, listing, log, column):
    with pytest.raises(SparkRuntimeException, match=f"Invalid {column}"):
        build_report(spark, listing, log, strict=True).collect()


def test_strict_mode_ignores_filtered_out_rows(spark):
    inventory_rows = [listed("a/x"), listed("a/y", "", isdeletemarker="true")]
    assert build_report(
        spark,
        inventory_rows,
        [make_log_row("a/x", "noon", "REST.PUT.OBJECT")],
        strict=True,
        min_dollars=0,
    ).first()


def test_view_windows_are_relative_to_query_time(spark, capsys):
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    log_df = make_access_log_df(
        spark,
        *[make_log_row("a/x", now - timedelta(hours=hours)) for hours in (23, 25)],
    )
    register_report(
        make_inventory_df(spark, listed("a/x", 500 * GIB)), log_df, "report_under_test"
    )
    result_df = spark.sql("SELECT op_count_1d, op_count_7d FROM report_under_test")
    assert tuple(result_df.first()) == (1, 2)
    result_df.explain(extended=True)
    assert "current_timestamp()" in capsys.readouterr().out


def test_rate_card_costs_match_sql_across_multiple_batches(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(variations, "RATES_PER_BATCH", 4)
    result_df = jobs.prefix_costs_by_rate_card(spark, sample_dir)
    assert_matches_sql(
        result_df, sample_dir, load_specifications()["prefix_costs_by_rate_card"]
    )


def test_plan_scans_each_input_once_without_python_udfs(spark_at_scale, sample_dir):
    plan = get_physical_plan(jobs.prefix_cost_report(spark_at_scale, sample_dir))
    assert [
        plan.count(operator)
        for operator in ("FileScan", "Join ", "Generate ", "Python")
    ] == [2, 1, 1, 0]
    assert (
        "ReadSchema: struct<requestdatetime:string,operation:string,key:string>" in plan
    )
    assert "EqualTo(islatest,true)" in plan
