"""Check that every job with a SQL specification matches DuckDB's result for that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tierscope.catalog import JOBS
from tierscope.specifications import load_specifications

SQL_SPECIFICATIONS = load_specifications()


@pytest.fixture(scope="module")
def comparisons(request, spark, spark_at_scale, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since query planning dominates the runtime of jobs this small."""
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (spark_at_scale, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def run_comparison(job: str, tables: str) -> int:
        session, data_dir = inputs[tables]
        return assert_matches_sql(
            JOBS[job](session, data_dir), data_dir, SQL_SPECIFICATIONS[job]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (case["job"], case["tables"]): pool.submit(run_comparison, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", SQL_SPECIFICATIONS)
def test_job_matches_sql_specification(comparisons, job, tables):
    row_count = comparisons[job, tables].result()
    assert (row_count == 0) == (tables == "empty")


@pytest.mark.parametrize("job", [job for job in JOBS if job not in SQL_SPECIFICATIONS])
def test_job_without_sql_specification_accepts_empty_tables(spark, empty_dir, job):
    assert JOBS[job](spark, empty_dir).collect() == []
