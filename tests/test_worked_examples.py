"""One small, hand-calculated example per job, covering ties, nulls and boundary values.

Each example defines the input tables, the output columns and row filter, and the expected rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime

import pytest

from tests.compare import assert_same_rows
from tests.rows import (
    GIB,
    LAST_DELIVERY_DATE,
    append_parquet_file,
    ago,
    listed,
    make_log_row,
)
from tierscope.catalog import JOBS
from tierscope.sources.schemas import TABLE_SCHEMAS

PREVIOUS_DELIVERY_DATE = date(2025, 9, 21)
MARKER = {"isdeletemarker": "true"}
OLD = {"islatest": "false"}
PUT = "REST.PUT.OBJECT"
RESTORE = "REST.POST.RESTORE"
COPY_SOURCE = "REST.COPY.OBJECT_GET"
INVALID_STATE_FIELDS = {"httpstatus": "403", "errorcode": "InvalidObjectState"}
DEEP_ARCHIVE_NAME = "glacier_deep_archive"
LARGE_OBJECT = listed("a/x", 500 * GIB)


@dataclass
class Example:
    columns: str
    expected: list[tuple]
    object_inventory: list[dict] = field(default_factory=list)
    access_log: list[dict] = field(default_factory=list)
    others: dict[str, list[tuple]] = field(default_factory=dict)
    where: str = "true"


def make_upload_part_row(key: str, part_number: int, size: int, time: datetime) -> dict:
    return make_log_row(
        key,
        time,
        "REST.PUT.PART",
        request_uri=f'"PUT /k?partNumber={part_number}&uploadId=u"',
        objectsize=size,
    )


def make_copy_log_rows(source: str, target: str, days_ago: int) -> list[dict]:
    operations_by_key = {source: COPY_SOURCE, target: "REST.COPY.OBJECT"}
    return [
        make_log_row(key, ago(days_ago), operation, requestid=source + target)
        for key, operation in operations_by_key.items()
    ]


REPORT_EXAMPLES = {
    "inventory_filter": Example(
        "key size",
        [("live", 1), ("bad size", None)],
        [
            listed("live"),
            listed("bad size", "1.5"),
            listed("loud", islatest="TRUE"),
            listed(None),
        ],
    ),
    "log_reads": Example(
        "key log_ts",
        [("-", ago(1)), ("k", None)],
        access_log=[
            make_log_row("-"),
            make_log_row("k", "soon", "rest.get.acl"),
            make_log_row(""),
            make_log_row("k", operation=PUT),
        ],
    ),
    "prefix_base": Example(
        "prefix inv_total_bytes op_count_1d op_count_7d op_bytes_7d",
        [("a", 5, 1, 2, 10), ("b", None, 1, 1, 0)],
        [listed("a/x", 5), listed("b/x", None)],
        [
            make_log_row("a/x", ago(1)),
            make_log_row("a/x", ago(1, seconds=1)),
            make_log_row("b/x", ago(-3)),
        ],
    ),
    "prefix_class_monthly_costs": Example(
        "window_days monthly_dollars",
        [(1, 6.4), (7, 6.4 + 5.000001 * 30 / 7)],
        [LARGE_OBJECT],
        [make_log_row("a/x", ago(7))],
        where="storage_class = 'standard_ia' AND window_days <= 7",
    ),
    "prefix_costs_by_rate_card": Example(
        "prefix storage_dollars retrieval_dollars request_dollars",
        [("a", 5.0, 0.0, 0.0002)],
        [LARGE_OBJECT, listed("small/x")],
        [make_log_row("a/x")],
        {"rate_cards": [("east", "standard", 0.01, None, 2.0)]},
    ),
}

COST_EXAMPLES = {
    "noncurrent_expiry_savings": Example(
        "keep_days version_count saving_dollars",
        [(7, 1, 0.022), (30, 1, 0.022)],
        [
            listed("a/x", GIB, **OLD),
            listed("a/x", None, ago(30), **MARKER),
            listed("a/y", GIB, **OLD),
        ],
    ),
    "unowned_prefixes": Example(
        "prefix object_count",
        [("a/free", 2), ("b", 1)],
        [listed(key) for key in ("a/owned/x", "a/free/x", "a/free/deep/x", "b/x")],
        others={"prefix_owners": [(1, "a/owned", "red"), (2, "b", None)]},
    ),
    "owner_chargeback": Example(
        "team object_count read_bytes_30d",
        [("top", 1, 0), ("later entry", 1, 7), ("(unowned)", 1, 0)],
        [listed("a/x"), listed("a/b/x", 7), listed("ab/x")],
        [make_log_row("a/b/x", ago(30)), make_log_row("a/b/x", ago(30, seconds=1))],
        {
            "prefix_owners": [
                (1, "a", "top"),
                (2, "a/b", "tied", PREVIOUS_DELIVERY_DATE),
                (3, "a/b", "later entry", PREVIOUS_DELIVERY_DATE),
            ]
        },
    ),
    "actual_class_costs": Example(
        "storageclass version_count dollars byte_share",
        [("STANDARD", 1, 0.022, 0.25), ("OTHER", 1, None, 0.75)],
        [
            listed("a/x", GIB),
            listed("a/x", GIB),
            listed("a/y", 3 * GIB, storageclass="glacier", **OLD),
        ],
    ),
    "age_idle_matrix": Example(
        "age_band idle_band object_count",
        [("7d", "14d", 1), ("none", "none", 1), ("older", "1d", 1)],
        [listed("a/x", 1, ago(7)), listed("a/y", 1, None), listed("a/z")],
        [make_log_row("a/x", ago(7, seconds=1)), make_log_row("a/z", ago(-5))],
    ),
    "cheapest_class_per_object": Example(
        "key best_class best_dollars",
        [
            ("empty", "standard", 0.0),
            ("idle", DEEP_ARCHIVE_NAME, 0.00128),
            ("read", "glacier_flexible_retrieval", 0.013811),
        ],
        [
            listed("empty", 0),
            listed("idle", GIB),
            listed("read", GIB),
            listed("unsized", None),
        ],
        [make_log_row("read")],
    ),
    "cheapest_class_per_prefix": Example(
        "prefix best_class online_class online_dollars",
        [("enough", DEEP_ARCHIVE_NAME, "glacier_instant_retrieval", 455 * 0.0041)],
        [listed("enough/x", 455 * GIB), listed("short/x", 454 * GIB)],
    ),
    "class_choice_backtest": Example(
        "chosen_class chosen_dollars hindsight_class hindsight_dollars",
        [(DEEP_ARCHIVE_NAME, 0.64 + 20 + 0.000202, "standard", 11.0)],
        [LARGE_OBJECT],
        [
            make_log_row("a/x", time)
            for time in (ago(60, seconds=1), ago(30), ago(0, seconds=1), ago(0))
        ],
    ),
    "cold_prefixes": Example(
        "prefix object_count last_read_ts",
        [("a/cold", 2, ago(90, seconds=1))],
        [listed("a/warm/x"), listed("a/cold/x"), listed("a/cold/deep/x", 1, None)],
        [
            make_log_row("a/warm/x", ago(90)),
            make_log_row("a/cold/x", ago(90, seconds=1)),
        ],
    ),
    "idle_tiering_costs": Example(
        "storage_class object_days",
        [("standard_ia", 10), ("glacier_instant_retrieval", 11), ("standard", 9)],
        [listed("a/x", GIB, ago(110))],
        [make_log_row("a/x", ago(10))],
    ),
    "lifecycle_rule_impact": Example(
        "rule_id matched_objects won_objects",
        [(1, 2, 1), (2, 1, 1), (3, 1, 0), (4, 0, 0)],
        [listed("ab", 5, ago(30)), listed("ac", 4, ago(30))],
        others={
            "lifecycle_rules": [
                (1, "", "Enabled", 30, None, "standard_ia"),
                *[
                    (rule_id, "a", "Enabled", 0, 5, DEEP_ARCHIVE_NAME)
                    for rule_id in (2, 3)
                ],
                (4, "a", "Disabled", 0, None, DEEP_ARCHIVE_NAME),
            ]
        },
    ),
    "noncurrent_version_costs": Example(
        "prefix current_bytes noncurrent_bytes marker_count",
        [("a", 1, 5, 1)],
        [
            listed("a/x"),
            *[listed("a/y", 5, **OLD)] * 2,
            listed("a/y", None, **MARKER),
            listed("b/x", islatest="FALSE"),
        ],
    ),
    "objects_stored_too_cold": Example(
        "bucket current_dollars",
        [("main", 0.022801)],
        [
            listed("k", GIB, storageclass="STANDARD_IA", bucket=bucket)
            for bucket in ("main", "replica")
        ],
        [make_log_row("k")],
    ),
    "small_object_overhead": Example(
        "prefix object_count small_count billed_bytes",
        [("a", 3, 2, 3 * 2**17)],
        [
            *[listed(f"a/{size}", size) for size in (0, 2**17 - 1, 2**17, None)],
            listed("b/x", 2**17),
        ],
    ),
    "outbound_transfer_by_site": Example(
        "folder site request_count transfer_dollars",
        [("a b", "site.example", 1, 0.09)],
        access_log=[
            *[
                make_log_row(
                    "a%20b/x",
                    remoteip="203.0.113.9",
                    bytessent=GIB,
                    referrer='"https://Site.example/p"',
                )
            ]
            * 2,
            make_log_row("inside/x", bytessent=GIB),
        ],
    ),
}

INVENTORY_EXAMPLES = {
    "observed_class_moves": Example(
        "folder from_class to_class min_age_days",
        [("moved", "STANDARD", "GLACIER", 397)],
        [
            listed(key, storageclass=storage_class, delivery_date=day)
            for key, final_class in {
                "moved/x": "GLACIER",
                "stayed/x": "STANDARD",
            }.items()
            for storage_class, day in [
                ("STANDARD", date(2025, 9, 14)),
                ("standard", PREVIOUS_DELIVERY_DATE),
                (final_class, LAST_DELIVERY_DATE),
            ]
        ],
    ),
    "replica_drift": Example(
        "key bucket_count min_bucket max_bucket",
        [("k", 3, "a", "c")],
        [
            listed("k", size, bucket=bucket)
            for bucket, size in zip("abcd", (1, 2, 2, None))
        ]
        + [listed("same", bucket=bucket) for bucket in "ab"],
    ),
    "duplicate_objects": Example(
        "file_name copy_count original_key extra_bytes",
        [("x", 2, "B/x", 5)],
        [
            listed("a/x", 5),
            listed("B/x", 5),
            listed("c/X", 5),
            listed("a/empty", 0),
            listed("b/empty", 0),
        ],
    ),
    "folder_tree_usage": Example(
        "path direct_bytes parent_share sibling_rank",
        [("a", 1, 1.0, 1), ("a/b", 4, 0.4, 1), ("a/c", 4, 0.4, 1), ("a/", 1, 0.1, 3)],
        [listed("a"), listed("a/b/x", 4), listed("a/c/x", 4), listed("a//x")],
    ),
    "inventory_delivery_diff": Example(
        "key change old_size new_size",
        [
            ("gone", "removed", 1, None),
            ("grown", "modified", None, 2),
            ("new", "added", None, 1),
        ],
        [
            listed("gone", delivery_date=PREVIOUS_DELIVERY_DATE),
            listed("grown", None, delivery_date=PREVIOUS_DELIVERY_DATE),
            listed("grown", 2),
        ]
        + [listed("new"), listed("same", 1, "2025-01-01T01:00:00+01:00")]
        + [
            listed(
                "same", 1, "2025-01-01T00:00:00Z", delivery_date=PREVIOUS_DELIVERY_DATE
            )
        ],
    ),
    "key_pattern_usage": Example(
        "pattern extension object_count directory_count",
        [("d#/", "gz", 3, 2), ("", "", 1, 1)],
        [listed(key) for key in ("d1/a.tar.GZ", "d1/b.gz", "d20/c.gz", "root7")],
    ),
    "prefix_growth": Example(
        "prefix delivery_date total_bytes byte_change",
        [
            ("a", PREVIOUS_DELIVERY_DATE, 5, None),
            ("a", LAST_DELIVERY_DATE, 0, -5),
            ("b", PREVIOUS_DELIVERY_DATE, 0, None),
            ("b", LAST_DELIVERY_DATE, 3, 3),
        ],
        [listed("a/x", 5, delivery_date=PREVIOUS_DELIVERY_DATE), listed("b/x", 3)],
    ),
    "short_lived_versions": Example(
        "version_count ended_30d_bytes ended_90d_bytes",
        [(2, 2, 3)],
        [
            listed("k", 1, ago(70), **OLD),
            listed("k", 2, ago(40), **OLD),
            listed("k", 9, ago(10, seconds=1), **MARKER),
        ],
    ),
    "stale_reported_objects": Example(
        "key reason",
        [("a", "deleted"), ("b", "not_live"), ("c", "gone")],
        [listed(key, delivery_date=PREVIOUS_DELIVERY_DATE) for key in "abcd"]
        + [listed("a", **MARKER), listed("b", **OLD), listed("d")],
    ),
    "point_in_time_restore_plan": Example(
        "bucket key action versionid",
        [
            ("main", "overwritten", "restore", "v1"),
            ("main", "purged", "lost", "v1"),
            ("", "newer", "delete", ""),
        ],
        [listed("overwritten"), listed("overwritten", 2, ago(5), versionid="v2")]
        + [listed("purged", delivery_date=PREVIOUS_DELIVERY_DATE)]
        + [
            listed("just in time", 1, datetime(2025, 8, 27, 12)),
            listed("tied"),
            listed("tied", **MARKER),
        ]
        + [
            listed(
                "newer", 1, datetime(2025, 8, 27, 12, 0, 1), versionid=None, bucket=""
            )
        ],
    ),
    "small_object_bundle_plan": Example(
        "key bundle_no byte_offset bundle_objects bundle_bytes",
        [("a/k", 0, 1_000_000, 11, 1_100_000), ("a/l", 1, 0, 1, 100_000)],
        [listed(f"a/{name}", 100_000) for name in "abcdefghijkl"]
        + [listed("a/y", 0), listed("a/z", 2**17)],
        where="key >= 'a/k'",
    ),
}

QUALITY_EXAMPLES = {
    "unlogged_writes": Example(
        "written_keys unlogged_bytes",
        [(3, 6)],
        [
            listed("a b", 1, ago(9)),
            listed("too late", 2, ago(9)),
            listed("c d", 4, ago(9)),
            listed("c%20d"),
        ],
        [
            make_log_row("a%20b", ago(10), PUT),
            make_log_row("too late", ago(7), PUT),
            make_log_row("c%20d", ago(9), PUT),
        ],
    ),
    "owner_register_audit": Example(
        "entry_id verdict meant_prefix",
        [
            (1, "in_force", None),
            (2, "superseded", None),
            (3, "misspelt", "a"),
            (4, "too_deep", None),
        ],
        [listed("a/x")],
        others={
            "prefix_owners": [
                (1, "a", "t", PREVIOUS_DELIVERY_DATE),
                (2, "a", "t"),
                (3, "A/", "t"),
                (4, "a/b/c/d/e/f", "t"),
            ]
        },
    ),
    "log_delivery_lag": Example(
        "file_count unknown_lag_count late_count median_lag_s",
        [(3, 1, 1, 86_400)],
        access_log=[
            make_log_row("k", log_file=file_name)
            for file_name in ("2025-10-01-00-00-00-A", "2025-10-01-00-00-01-A", "odd")
        ],
    ),
}

TRAFFIC_EXAMPLES = {
    "archive_restore_usage": Example(
        "folder unused_restores refused_reads stranded_keys",
        [
            ("before", 1, 1, 1),
            ("site", 0, 1, 0),
            ("copy", 0, 0, 0),
            ("elsewhere", 1, 0, 0),
            ("recent", 0, 0, 0),
        ],
        access_log=[
            *[
                make_log_row(key, ago(20.5), RESTORE)
                for key in ("before", "site", "copy", "elsewhere")
            ],
            make_log_row("recent", ago(6), RESTORE),
            make_log_row("before", ago(20.75)),
            make_log_row("site", ago(19.5), "WEBSITE.GET.OBJECT"),
            make_log_row("copy", ago(13.5), COPY_SOURCE),
            make_log_row("elsewhere", ago(19), bucket_name="replica"),
            *[
                make_log_row("before", ago(20.25), **INVALID_STATE_FIELDS),
                make_log_row("site", ago(20.75), **INVALID_STATE_FIELDS),
            ]
            * 2,
        ],
    ),
    "repeated_downloads": Example(
        "download_count repeat_count repeated_bytes",
        [(3, 1, 5)],
        access_log=[
            make_log_row("k", ago(days_ago), bytessent=5)
            for days_ago in (2.25, 2, 1.5, 1.5)
        ],
    ),
    "abandoned_multipart_uploads": Example(
        "key piece_count total_bytes",
        [("left", 2, 12)],
        access_log=[
            make_upload_part_row("left", part_number, size, ago(8))
            for part_number, size in [(1, 3), (1, 5), (2, 7)]
        ]
        + [
            make_upload_part_row("recent", 1, 1, ago(7)),
            make_upload_part_row("closed", 1, 1, ago(8)),
        ]
        + [
            make_upload_part_row("closed", 1, 1, ago(9))
            | {"operation": "REST.DELETE.UPLOAD"}
        ],
    ),
    "copy_lineage": Example(
        "key parent_key origin_key hops",
        [
            ("c", "a", "a", 1),
            ("d", "c", "a", 2),
            ("x", "y", None, None),
            ("y", "x", None, None),
        ],
        access_log=[
            row
            for pair in ("bc", "ac", "cd", "xy", "yx")
            for row in make_copy_log_rows(*pair, 5)
        ]
        + make_copy_log_rows("A", "c", 4),
    ),
    "daily_folder_reads": Example(
        "read_date read_count read_count_7d read_bytes_30d",
        [(date(2025, 7, 3), 0, 1, 5), (date(2025, 7, 4), 0, 0, 5)],
        [listed("k", 5)],
        [make_log_row("k", ago(96))],
        where="read_date < '2025-07-05'",
    ),
    "encoded_key_reads": Example(
        "key exact_reads decoded_reads",
        [("a+é", 1, 2)],
        [listed("a+é"), listed("b c"), listed("b%20c")],
        [
            make_log_row(key)
            for key in ("a+é", "a+%C3%A9", "a+%c3%a9", "a+%E9", "b%20c")
        ],
    ),
    "folder_readers": Example(
        "requester read_count object_count read_share",
        [("-", 3, 1, 0.75), ("reader", 1, 1, 0.25)],
        [listed("k")],
        [make_log_row("k", requester=requester) for requester in (None, "-", "-")]
        + [make_log_row("k", ago(90)), make_log_row("k", ago(91))],
    ),
    "hierarchical_hot_prefixes": Example(
        "prefix own_reads total_reads",
        [("a/hot", 396, 396), ("a/just", 2, 2), ("a", 2, 400)],
        access_log=[
            make_log_row(f"a/{name}/x")
            for name in ["hot"] * 396 + ["just", "just", "one", "other"]
        ],
    ),
    "idle_survival_curve": Example(
        "idle_days at_risk survival",
        [(1, 3, 1.0), (7, 2, 0.5), (14, 1, 0.5)],
        access_log=[
            make_log_row("a/x", ago(30)),
            make_log_row("a/x", ago(23)),
            make_log_row("a/y", ago(3)),
            make_log_row("a/y", ago(0)),
        ],
        where="idle_days <= 14",
    ),
    "modelled_vs_sent_bytes": Example(
        "range_reads other_reads modelled_bytes sent_ratio",
        [(1, 1, 20, 0.25)],
        [listed("k", 10)],
        [
            make_log_row("k", httpstatus="206", bytessent=5),
            make_log_row("k", httpstatus=None),
        ],
    ),
    "outdated_client_audit": Example(
        "request_count old_tls_count plain_count address_count",
        [(3, 1, 1, 1)],
        access_log=[
            make_log_row("k", tlsversion=tls_version)
            for tls_version in ("TLSv1.1", "TLSv1.2", None)
        ]
        + [make_log_row("k", tlsversion="-", remoteip="-")],
    ),
    "prefix_peak_request_rate": Example(
        "peak_per_second peak_per_minute peak_minute_start",
        [(2, 3, ago(seconds=200))],
        access_log=[
            make_log_row("k", ago(seconds=seconds_ago))
            for seconds_ago in (200, 200, 141, 140, 82)
        ],
    ),
    "prefix_working_set": Example(
        "window_days touched_objects touched_share",
        [(60, 1, 0.25), (90, 2, 1.0)],
        [listed("a/x", 1), listed("a/y", 3)],
        [
            make_log_row("a/x", ago(60)),
            make_log_row("a/x", ago(31)),
            make_log_row("a/y", ago(60, seconds=1)),
        ],
    ),
    "read_age_curve": Example(
        "age_days share_at_or_older",
        [(0, 1.0), (1, 0.5)],
        [listed("k", 1, ago(9))],
        [
            make_log_row("k", time)
            for time in (ago(9, seconds=1), ago(8, seconds=1), ago(8))
        ],
    ),
    "read_concentration": Example(
        "target_percent object_count total_bytes",
        [(50, 1, 100), (75, 2, 101), (90, 3, 111)],
        [listed("hot", 100), listed("a large", 10), listed("b small", 1)],
        [make_log_row(key) for key in ("hot", "hot", "a large", "b small")],
        where="target_percent BETWEEN 50 AND 90",
    ),
    "read_spike_days": Example(
        "folder read_count usual_count top_requester",
        [("ten", 10, 0, "-")],
        access_log=[make_log_row("ten"), make_log_row("ten", requester=None)] * 5
        + [make_log_row("nine")] * 9,
    ),
    "reader_sessions": Example(
        "start_ts read_count",
        [(ago(seconds=3_601), 2), (ago(0), 1)],
        access_log=[
            make_log_row("k", ago(seconds=seconds_ago))
            for seconds_ago in (3_601, 1_801, 0)
        ],
    ),
    "reads_at_historic_size": Example(
        "data_reads deleted_reads unknown_reads historic_bytes",
        [(2, 1, 1, 11)],
        [
            listed("k", 1, ago(9), **OLD),
            listed("k", 10, ago(7), **OLD),
            listed("k", None, ago(5), **MARKER),
        ],
        [make_log_row("k", ago(days_ago)) for days_ago in (10, 8, 7, 5)],
    ),
    "request_latency_percentiles": Example(
        "size_band request_count p50_ms p95_ms",
        [("medium", 4, 9, 100)],
        access_log=[
            make_log_row("k", totaltime=latency_ms, objectsize=2**17)
            for latency_ms in ("100", "9", "20", "3", "-")
        ],
    ),
    "request_mix_totals": Example(
        "detail bucket_name client_errors requester_count",
        [(0, None, 1, 1), (1, None, 1, 1), (2, "-", 1, 1), (3, "-", 1, 1)],
        access_log=[
            make_log_row("k", bucket_name=None, httpstatus="404"),
            make_log_row("k", bucket_name="-", httpstatus="4040"),
        ],
    ),
    "shared_reader_groups": Example(
        "folder group_id group_requesters",
        [("a", "a", 2), ("b", "a", 2), ("c", "a", 2), ("x", "x", 1)],
        access_log=[
            make_log_row(key, requester=requester)
            for key, requester in ("ax", "bx", "by", "cy", "xa", "c-", "x-")
        ],
    ),
    "top_objects_per_prefix": Example(
        "position key byte_share",
        [
            (1, "a/z", 0.25),
            (2, "a/b", 0.25),
            (3, "a/c", 0.125),
            (4, "a/d", 0.125),
            (5, "a/e", 0.125),
        ],
        [listed("a/b", 2), *[listed(f"a/{name}") for name in "cdefz"]],
        [make_log_row(f"a/{name}") for name in "bcdefzz"],
    ),
    "unmatched_reads": Example(
        "key reason",
        [
            ("-", "bucket_operation"),
            ("old", "not_live"),
            ("lost", "missing"),
            ("new", "unlisted"),
        ],
        [listed("old", **OLD), listed("live")],
        [
            make_log_row(key, httpstatus="404")
            for key in ("-", "old", "lost", "new", "live")
        ]
        + [make_log_row("new")],
    ),
}

EXAMPLES = (
    REPORT_EXAMPLES
    | COST_EXAMPLES
    | INVENTORY_EXAMPLES
    | QUALITY_EXAMPLES
    | TRAFFIC_EXAMPLES
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since query planning dominates runtime on inputs this small."""

    def run_example(job: str, input_dir: str) -> list:
        example = EXAMPLES[job]
        append_parquet_file(input_dir, "object_inventory", example.object_inventory)
        append_parquet_file(input_dir, "access_log", example.access_log)
        for table, rows in example.others.items():
            column_names = [
                column.split()[0] for column in TABLE_SCHEMAS[table].split(", ")
            ]
            append_parquet_file(
                input_dir, table, [dict(zip(column_names, row)) for row in rows]
            )
        return (
            JOBS[job](spark, input_dir)
            .filter(example.where)
            .select(*example.columns.split())
            .collect()
        )

    selected_jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if test.function is test_example
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            job: pool.submit(run_example, job, str(tmp_path_factory.mktemp(job)))
            for job in selected_jobs
        }


@pytest.mark.parametrize("job", EXAMPLES)
def test_example(results, job):
    assert_same_rows(results[job].result(), EXAMPLES[job].expected)


def test_rerun_overwrites_manifests_partitioned_by_bucket_and_action(spark, tmp_path):
    append_parquet_file(tmp_path, "object_inventory", [listed("k", 1, ago(5))])
    restore_plan_job = JOBS["point_in_time_restore_plan"]
    assert restore_plan_job(spark, str(tmp_path), f"{tmp_path}/out").count() == 1
    assert list(tmp_path.glob("out/manifests/*/bucket=main/action=delete/*.parquet"))
    assert restore_plan_job(
        spark, str(tmp_path), f"{tmp_path}/out", moment=ago(5)
    ).isEmpty()
