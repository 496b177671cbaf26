"""End-to-end CLI tests, using synthetic input files."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_same_rows
from tests.rows import GIB, append_parquet_file, ago, listed, log_line, make_log_row
from tierscope.catalog import JOBS, get_job_summary
from tierscope.cli import main


@pytest.fixture
def raw_files(tmp_path):
    for name, text in {
        "listing": f"main,a/x,v1,true,false,{500 * GIB},2025-01-01T00:00:00.000Z,STANDARD",
        "logs": log_line(make_log_row("a/x", ago(3))),
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "file").write_text(text)
    return tmp_path


def test_list_describes_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS)


def test_readme_describes_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in JOBS if f"- `{name}`: {get_job_summary(name)}" not in readme
    ] == []


def test_report_saves_output_and_fails_if_path_exists(spark, raw_files):
    args = f"report --inventory {raw_files}/listing --logs {raw_files}/logs --no-header --as-of 2025-10-01".split()
    args += ["--save", f"{raw_files}/out", "--format", "csv"]
    main(args)
    saved_df = spark.read.csv(f"{raw_files}/out", header=True)
    assert_same_rows(
        saved_df.select("prefix", "inv_total_gb", "op_count_1d", "op_count_7d"),
        [("a", "500.0", "0", "1")],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)


def test_ingest_prints_summary_of_stored_data(spark, raw_files, capsys):
    main(["ingest", "--logs", f"{raw_files}/logs", "--output-dir", f"{raw_files}/out"])
    assert "2025-09-28" in capsys.readouterr().out


def test_check_logs_quarantines_malformed_line_with_line_number(spark, raw_files):
    (raw_files / "logs" / "damaged").write_text(
        f"{log_line(make_log_row('a/x'))}\ngarbage"
    )
    main(f"check-logs --logs {raw_files}/logs --quarantine {raw_files}/bad".split())
    assert_same_rows(
        spark.read.parquet(f"{raw_files}/bad").drop("file_name"),
        [(2, "malformed", "garbage")],
    )


def test_batch_and_streaming_jobs_run_on_loaded_tables(spark, raw_files):
    tables_arg = f"--tables {raw_files}/tables"
    for day in ("2025-09-21", "2025-09-28"):
        (raw_files / "logs" / day).write_text(
            f"{log_line(make_log_row('a/x'))}\ngarbage"
        )
        main(
            f"load-listing --inventory {raw_files}/listing --no-header --date {day} {tables_arg}".split()
        )
        main(f"load-logs --logs {raw_files}/logs {tables_arg}".split())

    def run_job(job: str):
        main(
            f"run {job} {tables_arg} --as-of 2025-10-01 --save {raw_files}/{job}".split()
        )
        return spark.read.parquet(f"{raw_files}/{job}")

    assert_same_rows(
        run_job("prefix_growth").selectExpr("day(delivery_date)", "byte_change"),
        [(21, None), (28, 0)],
    )
    assert run_job("object_read_windows").first().read_count == 3
    assert run_job("stream_prefix_read_windows").first().op_count_7d == 3
    assert run_job("stream_prefix_storage").first().total_bytes == 500 * GIB


def test_load_listing_allows_retry_after_failure_but_not_after_success(
    spark, raw_files
):
    load_args = f"load-listing --inventory {raw_files}/listing --no-header --date 2025-09-28 --tables {raw_files}".split()
    gzip_path = raw_files / "listing" / "more.csv.gz"
    gzip_path.write_text("not compressed at all")
    with pytest.raises(Exception, match="more.csv.gz"):
        main(load_args)
    gzip_path.write_bytes(gzip.compress(b"main,a/y"))
    main(load_args)
    with pytest.raises(FileExistsError):
        main(load_args)
    assert spark.read.parquet(f"{raw_files}/object_inventory.parquet").count() == 2


def test_run_passes_as_of_time_to_job(spark, tmp_path):
    append_parquet_file(tmp_path, "object_inventory", [listed("a/x")])
    append_parquet_file(tmp_path, "access_log", [make_log_row("a/x", ago(3))])
    main(
        f"run object_read_windows --tables {tmp_path} --as-of 2025-09-29T02:00+02:00 --save {tmp_path}/out".split()
    )
    assert spark.read.parquet(f"{tmp_path}/out").first().op_count_1d == 1


def test_run_rejects_output_dir_when_job_does_not_use_it(capsys):
    with pytest.raises(SystemExit):
        main(["run", "inventory_latest", "--tables", "in", "--output-dir", "out"])
    assert "--save" in capsys.readouterr().err
