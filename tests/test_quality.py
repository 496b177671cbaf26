"""Tests for the output of the validation jobs. The invalid rows and log lines are synthetic."""

from __future__ import annotations

from tests.compare import assert_same_rows, fetch_sql_rows
from tests.rows import LAST_DELIVERY_DATE, append_parquet_file, ago, listed
from tierscope.plans.quality import jobs


def test_inventory_rows_are_routed_to_clean_or_quarantine_table(spark, tmp_path):
    valid_rows = [
        listed("k", 7),
        listed("k", 7),
        listed("marker", "", isdeletemarker="true"),
    ]
    invalid_by_reason = {
        "no_key": listed("", "x", islatest="TRUE"),
        "bad_flag": listed("k", "x", "x", isdeletemarker=None),
        "bad_time": listed("k", "x", "2025-07-01"),
        "bad_size": listed("k", " 7"),
    }
    append_parquet_file(
        tmp_path, "object_inventory", [*valid_rows, *invalid_by_reason.values()]
    )
    counts_df = jobs.inventory_validation(spark, str(tmp_path), str(tmp_path))

    assert_same_rows(
        counts_df,
        [
            (LAST_DELIVERY_DATE, "ok", 3, 1),
            *[(LAST_DELIVERY_DATE, reason, 1, 0) for reason in invalid_by_reason],
        ],
    )
    clean_df = spark.read.parquet(str(tmp_path / "clean")).select(
        "key", "isdeletemarker", "size", "lastmodified_ts"
    )
    assert_same_rows(
        clean_df,
        [
            ("k", False, 7, ago(400)),
            ("k", False, 7, ago(400)),
            ("marker", True, None, ago(400)),
        ],
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(
        quarantine_df,
        [(*row.values(), reason) for reason, row in invalid_by_reason.items()],
    )


def test_invalid_log_lines_are_quarantined_with_location_and_reason(
    spark, awkward_dir, tmp_path
):
    jobs.access_log_validation(spark, awkward_dir, str(tmp_path))
    invalid_lines_sql = """SELECT file_name, line_no, if(fits, 'bad_time', 'malformed'), line
                   FROM log_line_fields WHERE ts IS NULL"""
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")),
        fetch_sql_rows(awkward_dir, invalid_lines_sql),
    )
