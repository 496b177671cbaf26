"""Tests for persistent catalog views, using synthetic input."""

from __future__ import annotations

from datetime import datetime, timezone

from tests.compare import assert_same_rows, get_physical_plan
from tests.rows import GIB, NOW, listed, log_line, make_log_row
from tierscope import (
    prefix_cost_report,
    read_access_logs,
    read_inventory,
    register_views,
)
from tierscope.sources.schemas import INVENTORY_COLUMNS


def make_csv_line(key: str) -> str:
    return ",".join(listed(key, 500 * GIB)[name] for name in INVENTORY_COLUMNS)


def test_views_work_across_sessions_pick_up_new_files_and_keep_files_on_drop(
    spark, tmp_path
):
    inventory_dir = tmp_path / "it's listings"
    log_dir = tmp_path / "logs"
    (inventory_dir / "day").mkdir(parents=True)
    log_dir.mkdir()
    (inventory_dir / "day" / "a.csv").write_text(
        f"{make_csv_line('skipped/x')}\n{make_csv_line('a/x')}\n\"cut off\n"
    )
    (log_dir / "first").write_text(log_line(make_log_row("a/x")))
    spark.sql("CREATE DATABASE costs")
    view_names = {
        "inventory_name": "costs.listing",
        "log_name": "costs.log",
        "report_name": "costs.report",
    }
    for _ in range(2):
        register_views(spark, str(inventory_dir), str(log_dir), as_of=NOW, **view_names)
    other_session = spark.newSession()
    assert other_session.sql(
        "SELECT prefix, op_count_7d FROM costs.report"
    ).collect() == [("a", 1)]

    (inventory_dir / "b.csv").write_text(f"\n{make_csv_line('b/x')}\n")
    (log_dir / "second").write_text(
        log_line(make_log_row("b/x", datetime.now(timezone.utc)))
    )
    inventory_df = read_inventory(spark, str(inventory_dir))
    log_df = read_access_logs(spark, str(log_dir))
    for name, expected_df in zip(
        view_names.values(),
        [inventory_df, log_df, prefix_cost_report(inventory_df, log_df, NOW)],
    ):
        assert other_session.table(
            name
        ).dtypes == expected_df.dtypes and "Python" not in get_physical_plan(
            other_session.table(name)
        )
        assert_same_rows(other_session.table(name), expected_df.collect())

    register_views(spark, str(inventory_dir), str(log_dir), **view_names)
    assert other_session.sql(
        "SELECT prefix, op_count_7d FROM costs.report"
    ).collect() == [("a", 0), ("b", 1)]
    spark.sql("DROP DATABASE costs CASCADE")
    assert (inventory_dir / "b.csv").exists() and (log_dir / "first").exists()
