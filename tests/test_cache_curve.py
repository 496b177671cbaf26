"""Test cache hit ratios against brute-force reuse distances."""

from __future__ import annotations

from random import Random

import pytest

from tests.compare import assert_same_rows
from tests.rows import GIB, ago, make_access_log_df, make_log_row
from tierscope.plans.traffic import cache_curve


def test_download_is_cache_hit_when_reuse_distance_equals_capacity(spark):
    downloads = [
        make_log_row(key, ago(9 - day), objectsize=GIB, bytessent=day)
        for day, key in enumerate("abba")
    ]
    ignored_rows = [
        downloads[1] | {"log_file": "again"},
        make_log_row("c", ago(7.5), objectsize=GIB, httpstatus="304"),
    ]
    curve_df = cache_curve.cache_hit_curve(
        make_access_log_df(spark, *downloads, *ignored_rows), [1, 2]
    )
    assert_same_rows(curve_df, [(1, 4, 6, 1 / 4, 2 / 6), (2, 4, 6, 2 / 4, 5 / 6)])


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_hit_ratios_are_exact_for_single_and_multiple_time_blocks(
    request, monkeypatch, session
):
    monkeypatch.setattr(cache_curve, "_DOWNLOADS_PER_ROW", 2)
    rng, capacities = Random(0), [4, 30, 80, 150]
    keys = rng.choices(
        [f"k{n}" for n in range(60)], [1 / rank for rank in range(1, 61)], k=900
    )
    downloads = sorted(
        (ago(rng.randrange(300)), key, rng.randrange(99), rng.randint(1, 4))
        for key in keys
    )
    max_size_by_key = {
        key: max(size for _, other_key, _, size in downloads if other_key == key)
        for key in set(keys)
    }
    reuses, last_index_by_key = [], {}
    for i, (_, key, bytes_sent, _) in enumerate(downloads):
        if key in last_index_by_key:
            reuses.append(
                (
                    sum(
                        map(
                            max_size_by_key.get,
                            {row[1] for row in downloads[last_index_by_key[key] : i]},
                        )
                    ),
                    bytes_sent,
                )
            )
        last_index_by_key[key] = i
    total_bytes = sum(row[2] for row in downloads)
    hits = {
        capacity: [
            bytes_sent for distance, bytes_sent in reuses if distance <= capacity
        ]
        for capacity in capacities
    }

    rows = [
        make_log_row(
            key,
            request_time,
            bytessent=bytes_sent,
            objectsize=size * GIB,
            requestid=str(i),
        )
        for i, (request_time, key, bytes_sent, size) in enumerate(downloads)
    ]
    curve_df = cache_curve.cache_hit_curve(
        make_access_log_df(request.getfixturevalue(session), *rows), capacities
    )
    expected = [
        (capacity, 900, total_bytes, len(hit_bytes) / 900, sum(hit_bytes) / total_bytes)
        for capacity, hit_bytes in hits.items()
    ]
    assert_same_rows(curve_df, expected)
