"""Tests for sketch- and sample-based estimates, checked against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date
from random import Random

import pytest

from tests.compare import assert_same_rows, fetch_sql_rows
from tests.rows import append_parquet_file, ago, listed, make_log_row
from tierscope.plans.estimates import jobs, reach, sizes
from tierscope.sources.store import Store
from tierscope.sources.tables import TableCatalog


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write synthetic tables whose key cardinality per prefix far exceeds what a sketch can represent exactly."""
    rng = Random(4)
    tables_dir = tmp_path_factory.mktemp("crowded")
    keys = [f"top/{number % 3}/{number}" for number in range(40_000)]
    append_parquet_file(
        tables_dir,
        "object_inventory",
        [listed(key, int(rng.lognormvariate(20, 2.5))) for key in keys],
    )
    append_parquet_file(
        tables_dir,
        "access_log",
        [make_log_row(key, ago(rng.randint(1, 9)), remoteip=key[-4:]) for key in keys],
    )
    return str(tables_dir)


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.03, abs=1)


def test_approx_prefix_reach_is_within_tolerance(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        """SELECT prefix, prefix_level, count(*), count(DISTINCT key), count(DISTINCT nullif(remoteip, '-'))
           FROM key_reads JOIN key_prefixes USING (key) WHERE ts >= '2025-07-03' GROUP BY ALL""",
    )
    expected = {
        prefix: (level, reads, approx_count(key_count), approx_count(ip_count))
        for prefix, level, reads, key_count, ip_count in exact_rows
    }
    assert {
        row[0]: row[1:] for row in jobs.approx_prefix_reach(spark, data_dir).collect()
    } == expected


def test_stored_sketches_estimate_distinct_keys_for_rolling_windows_and_date_ranges(
    spark, data_dir, tmp_path
):
    exact_rows = fetch_sql_rows(
        data_dir,
        """SELECT top_prefix, day, count(*), count(DISTINCT key) FILTER (day - ts::DATE < 7), count(DISTINCT key)
           FROM key_reads JOIN key_paths USING (key)
                JOIN (SELECT DATE '2025-07-03' + range::INT AS day FROM range(90)) ON day - ts::DATE BETWEEN 0 AND 29
           GROUP BY top_prefix, day""",
    )
    expected = {
        (prefix, day): (reads, approx_count(keys_7d), approx_count(keys_30d))
        for prefix, day, reads, keys_7d, keys_30d in exact_rows
    }
    result = jobs.approx_rolling_keys_read(spark, data_dir, str(tmp_path)).collect()
    assert {row[:2]: row[2:] for row in result} == expected

    last_day = date(2025, 9, 30)
    september_df = reach.keys_read_between(
        Store(spark, tmp_path).read(reach.DAILY_KEYS), date(2025, 9, 1), last_day
    )
    expected_september = {
        prefix: (reads, approx_count(keys_30d))
        for prefix, day, reads, _, keys_30d in exact_rows
        if day == last_day
    }
    assert {row[0]: row[1:] for row in september_df.collect()} == expected_september


def test_approx_size_quantiles_are_within_rank_tolerance(spark, data_dir):
    query = """SELECT prefix, list(size ORDER BY size)
               FROM objects JOIN key_prefixes USING (key) WHERE size IS NOT NULL GROUP BY prefix"""
    sizes_by_prefix = dict(fetch_sql_rows(data_dir, query))
    result = jobs.approx_size_quantiles(spark, data_dir).collect()
    assert sorted(row.prefix for row in result) == sorted(sizes_by_prefix)
    for row in result:
        values = sizes_by_prefix[row.prefix]
        assert (row.object_count, row.min_size, row.max_size) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row.p50_size <= row.p90_size <= row.p99_size
        for percentile in sizes.PERCENTS:
            size = row[f"p{percentile}_size"]
            tolerance = len(values) / 100 + 1
            min_rank = bisect_left(values, size) + 1
            max_rank = bisect_right(values, size)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile * len(values) / 100
                <= max_rank + tolerance
            )


def test_sample_includes_all_large_objects_and_estimates_total_bytes(spark, data_dir):
    threshold = sizes.SAMPLE_THRESHOLD_BYTES
    size_by_key = dict(
        fetch_sql_rows(data_dir, "SELECT key, size FROM objects WHERE size > 0")
    )
    sample = jobs.size_weighted_object_sample(spark, data_dir).collect()
    assert all(
        row.size == size_by_key[row.key]
        and row.weight_bytes == max(row.size, threshold)
        for row in sample
    )
    assert {row.key for row in sample} >= {
        key for key, size in size_by_key.items() if size >= threshold
    }
    stddev_bound = (
        threshold * sum(size for size in size_by_key.values() if size < threshold)
    ) ** 0.5
    assert sum(row.weight_bytes for row in sample) == pytest.approx(
        sum(size_by_key.values()), abs=4 * stddev_bound
    )


def test_sample_depends_on_seed_but_not_row_order(spark, crowded_dir):
    inventory_df = TableCatalog(spark, crowded_dir).inventory
    sample = sizes.size_weighted_object_sample(inventory_df, seed=1).collect()
    assert_same_rows(
        sizes.size_weighted_object_sample(inventory_df.repartition(5), seed=1), sample
    )
    assert set(
        sizes.size_weighted_object_sample(inventory_df, seed=2).collect()
    ) != set(sample)
