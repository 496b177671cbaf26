"""Check that streaming jobs match the batch result despite late data, duplicates, interruptions and restarts."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    NOW,
    append_parquet_file,
    ago,
    listed,
    log_line,
    make_access_log_df,
    make_log_row,
    read_table_rows,
)
from tests.stops import stopped_at_commit
from tierscope.catalog import JOBS
from tierscope.operators.joins import ROWS_PER_TASK_SETTING
from tierscope.sources.store import Transaction, Store
from tierscope.sources.tables import TableCatalog
from tierscope.specifications import load_specifications
from tierscope.streaming import error_bursts, jobs, log_ingest, request_dedup

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends a file of log rows, restarts a job, and returns its result."""

    def append_and_run(job, *rows: dict):
        append_parquet_file(tmp_path / "in", "access_log", list(rows))
        return job(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    return append_and_run


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr("tierscope.sources.store.APPENDS_BEFORE_COMPACTION", 2)
    streaming_table = "access_log"
    static_table = "object_inventory"
    if job == "stream_prefix_storage":
        streaming_table, static_table = static_table, streaming_table
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    rows = read_table_rows(awkward_dir, streaming_table)
    append_parquet_file(
        data_dir, static_table, read_table_rows(awkward_dir, static_table)
    )

    append_parquet_file(data_dir, streaming_table, rows[0::3])
    JOBS[job](spark, data_dir, output_dir)
    append_parquet_file(data_dir, streaming_table, rows[1::3])
    for published in (False, True):
        with stopped_at_commit(published=published):
            JOBS[job](spark, data_dir, output_dir)
    append_parquet_file(data_dir, streaming_table, rows[2::3])
    assert_matches_sql(
        JOBS[job](spark, data_dir, output_dir), awkward_dir, load_specifications()[job]
    )


@pytest.mark.parametrize(
    "job",
    sorted(
        set(STREAMING_JOBS) - {"stream_request_dedup", "stream_prefix_read_windows"}
    ),
)
def test_small_batch_does_not_shuffle_or_rewrite_full_state(spark, tmp_path, job):
    def run_and_measure_batch(keys: list[str], size: int) -> tuple[int, int]:
        requests = [(ago(50),), (ago(3), "REST.PUT.OBJECT"), (ago(3, seconds=-size),)]
        append_parquet_file(
            tmp_path / "in", "object_inventory", [listed(key, size) for key in keys]
        )
        append_parquet_file(
            tmp_path / "in",
            "access_log",
            [make_log_row(key, *request) for key in keys for request in requests],
        )
        shuffle_dir = Path(spark.conf.get("spark.local.dir"))
        output_dir = tmp_path / "out"
        existing_files = {
            *shuffle_dir.rglob("shuffle_*.data"),
            *output_dir.rglob("*.parquet"),
        }
        JOBS[job](spark, str(tmp_path / "in"), str(output_dir))
        shuffled_bytes = sum(
            path.stat().st_size
            for path in set(shuffle_dir.rglob("shuffle_*.data")) - existing_files
        )
        return shuffled_bytes, sum(
            pq.read_metadata(path).num_rows
            for path in set(output_dir.rglob("*.parquet")) - existing_files
        )

    keys = [f"top/folder{i}/x" for i in range(20_000)]
    assert run_and_measure_batch(keys, 1)[1] >= len(keys)
    shuffled_bytes, written_rows = run_and_measure_batch(keys[:2], 2)
    # The small batch produces at most 2 keys x 2 timestamps x 2 sliding windows = 8 rows.
    # Shuffling the stored state would cost several bytes per key.
    assert 0 < written_rows <= 2 * 2 * 2 and shuffled_bytes < len(keys)


def test_dedup_partition_size_stays_bounded_as_batch_grows(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    original_append = Transaction.append
    max_partition_sizes = []
    session.conf.set(ROWS_PER_TASK_SETTING, 100)

    def measure_and_append(txn, table, df):
        max_partition_sizes.append(
            df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert (
            "Aggregate" not in plan[plan.index("Exchange hashpartitioning") :]
        ), "records pile up as they are read"
        return original_append(txn, table, df)

    monkeypatch.setattr(Transaction, "append", measure_and_append)
    for rows_per_core in (200, 1_000):
        count = rows_per_core * spark.sparkContext.defaultParallelism
        records = [
            make_log_row("k", requestid=str(i), bytessent=2) for i in range(count)
        ]
        append_parquet_file(tmp_path / "in", "access_log", records + records[::10])
        result_df = jobs.stream_request_dedup(
            session, str(tmp_path / "in"), str(tmp_path / "out")
        )
        assert_same_rows(result_df, [(ago(1).date(), count, count, 2 * count)])
    assert len(max_partition_sizes) == 2 and max(max_partition_sizes) < 300


def test_skewed_record_is_deduplicated_before_shuffle_and_stored_once(
    spark_at_scale, tmp_path
):
    rows = [make_log_row("flood")] * 500 + [
        make_log_row("flood", bytessent=1),
        make_log_row("other"),
        make_log_row("other"),
    ]
    assert (
        request_dedup._deduplicate_skewed_rows(
            make_access_log_df(spark_at_scale, *rows)
        ).count()
        == 4
    )
    for _ in range(2):
        append_parquet_file(tmp_path / "in", "access_log", rows)
        result_df = jobs.stream_request_dedup(
            spark_at_scale, str(tmp_path / "in"), str(tmp_path / "out")
        )
        assert_same_rows(result_df, [(ago(1).date(), 3, 3, 1)])


@pytest.mark.parametrize("setting, split_bytes", [("128m", 2**24), ("1m", 2**20)])
def test_split_size_is_capped_during_append_then_restored(
    spark, tmp_path, monkeypatch, setting, split_bytes
):
    session = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    observed_values = []
    session.conf.set(conf_key, setting)
    monkeypatch.setattr(
        Transaction,
        "append",
        lambda *_: observed_values.append(session.conf.get(conf_key)),
    )
    append_parquet_file(tmp_path / "in", "access_log", [make_log_row("k")])
    jobs.stream_request_dedup(session, str(tmp_path / "in"), str(tmp_path / "out"))
    assert (
        observed_values == [str(split_bytes)] and session.conf.get(conf_key) == setting
    )


def test_late_read_retracts_wakeup_or_shortens_idle_period(feed, monkeypatch):
    monkeypatch.setattr("tierscope.sources.store.APPENDS_BEFORE_COMPACTION", 2)
    job = jobs.stream_idle_key_wakeups
    unaffected_row = ("other", ago(10), ago(40), 30)
    result_df = feed(
        job,
        make_log_row("k", ago(100)),
        make_log_row("k", ago(10)),
        make_log_row("other", ago(40)),
        make_log_row("other", ago(10)),
    )
    assert_same_rows(result_df, [("k", ago(10), ago(100), 90), unaffected_row])
    assert_same_rows(
        feed(job, make_log_row("k", ago(80))),
        [("k", ago(10), ago(80), 70), unaffected_row],
    )
    assert_same_rows(
        feed(job, make_log_row("k", ago(55)), make_log_row("k", ago(30))),
        [unaffected_row],
    )


def test_late_successful_requests_retract_alert(feed):
    failures = [make_log_row("a/b/x", ago(3), httpstatus="503")] * 5
    window_starts = [ago(3, minutes=5), ago(3)]
    assert_same_rows(
        feed(jobs.stream_error_bursts, *failures),
        [("a/b", start, 5, 5) for start in window_starts],
    )
    assert feed(
        jobs.stream_error_bursts, *[make_log_row("a/b/y", ago(3))] * 5
    ).isEmpty()


def test_running_stream_processes_new_files(spark, tmp_path):
    failures = [make_log_row("a/b/x", httpstatus="403")] * 3
    store = Store(spark, tmp_path / "out")
    append_parquet_file(tmp_path, "access_log", failures)
    query = error_bursts.start_error_bursts(
        TableCatalog(spark, tmp_path).stream("access_log"), store, every="1 second"
    )
    try:
        query.processAllAvailable()
        assert error_bursts.read_alerts(store).isEmpty()
        append_parquet_file(tmp_path, "access_log", failures)
        query.processAllAvailable()
        assert [
            row.error_count for row in error_bursts.read_alerts(store).collect()
        ] == [6, 6]
    finally:
        query.stop()


def test_reads_join_writes_across_week_boundary_in_either_arrival_order(feed):
    job = jobs.stream_reads_after_write
    sunday = ago(2, hours=1)
    monday = ago(2, hours=-1)
    feed(
        job,
        make_log_row("read first", monday),
        make_log_row("written first", sunday, "REST.PUT.OBJECT"),
    )
    feed(job, make_log_row("read first", sunday, "REST.PUT.OBJECT"))
    result_df = feed(
        job,
        make_log_row("written first", monday),
        make_log_row("written first", ago(1, hours=1)),
    )
    assert_same_rows(
        result_df,
        [("read first", sunday, 1, 7_200), ("written first", sunday, 1, 7_200)],
    )


def test_store_rejects_mismatched_stream_id(spark, tmp_path, feed):
    with Store(spark, tmp_path / "out").commit() as txn:
        txn.notes.update(stream_id="another", batch_id=7)
    with pytest.raises(StreamingQueryException, match="another stream"):
        feed(jobs.stream_request_dedup, make_log_row("k"))


def test_read_windows_reject_changed_as_of_time(spark, tmp_path, feed):
    append_parquet_file(tmp_path / "in", "object_inventory", [listed("k")])
    feed(jobs.stream_prefix_read_windows, make_log_row("k"))
    with pytest.raises(ValueError, match=str(NOW)):
        jobs.stream_prefix_read_windows(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), as_of=ago(-1)
        )


def test_ingests_log_files_exactly_once_and_quarantines_invalid_lines(spark, tmp_path):
    log_dir = tmp_path / "logs"
    output_dir = str(tmp_path / "out")
    log_dir.mkdir()
    # Synthetic log lines, two of them deliberately corrupted.
    valid_line = log_line(make_log_row("k", ago(1), bytessent=5))
    late_line = log_line(make_log_row("k", ago(9)))
    invalid_lines = {
        "garbage": "malformed",
        log_line(make_log_row("k", "31/Sep/2025:00:00:00 +0000")): "bad_time",
    }

    (log_dir / "first").write_text(f"{valid_line}\n{valid_line}\n")
    log_ingest.ingest_folder(spark, str(log_dir), output_dir)
    (log_dir / "second").write_text("\n".join([valid_line, late_line, *invalid_lines]))
    for published in (False, True):
        with stopped_at_commit(published=published):
            log_ingest.ingest_folder(spark, str(log_dir), output_dir)

    expected = [
        (ago(1).date(), "REST.GET.OBJECT", 3, 2, 15),
        (ago(9).date(), "REST.GET.OBJECT", 1, 1, 0),
    ]
    assert_same_rows(
        log_ingest.ingest_folder(spark, str(log_dir), output_dir), expected
    )
    quarantined_rows = Store(spark, output_dir).read(log_ingest.QUARANTINE).collect()
    assert sorted((row.line, row.reason) for row in quarantined_rows) == sorted(
        invalid_lines.items()
    )
    assert all(row.file_name.endswith("/second") for row in quarantined_rows)
