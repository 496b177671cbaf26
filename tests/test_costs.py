"""Tests for bills, tiering plans and lifecycle policies, checked against manual calculations and brute-force search."""

from __future__ import annotations

import json
from bisect import bisect_right
from datetime import date, datetime, timedelta
from itertools import combinations, groupby, pairwise, product
from random import Random

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.rows import (
    GIB,
    NOW,
    append_parquet_file,
    ago,
    make_inventory_df,
    listed,
    make_access_log_df,
    make_log_row,
)
from tierscope.functions.prices import (
    CLASSES,
    DEFAULT_PRICING,
    LISTED_CLASSES,
    ONLINE_CLASSES,
)
from tierscope.operators.rule_budget import select_rules_within_budget
from tierscope.plans.costs import jobs
from tierscope.plans.costs.monthly_bill import LINE_ITEMS, monthly_bill_estimate
from tierscope.plans.costs.payback import transition_payback
from tierscope.plans.costs.policy_search import BAND_STARTS, lifecycle_policy_search
from tierscope.plans.costs.tiering_plan import best_disjoint_prefixes
from tierscope.sources.tables import TableCatalog
from tierscope.specifications import load_specifications


def has_nested_prefixes(prefixes) -> bool:
    return any(
        inner.startswith(f"{outer}/") for outer in prefixes for inner in prefixes
    )


def get_transitions_by_prefix(
    policy, bucket: str = "main"
) -> dict[str, list[tuple[int, str]]]:
    rows = sorted(
        (row for row in policy if row.bucket == bucket),
        key=lambda row: (row.key_prefix, row.step),
    )
    rules = groupby(rows, key=lambda row: row.key_prefix)
    return {
        prefix: [(row.min_age_days, row.target_class) for row in steps]
        for prefix, steps in rules
    }


def test_transition_output_is_partitioned_by_storage_class(
    spark, awkward_dir, tmp_path
):
    recommendations = jobs.cheapest_class_per_object(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    transitions = [
        (row.key, row.size, row.best_class)
        for row in recommendations
        if row.best_class != "standard"
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "moves")), transitions)
    assert {path.name for path in tmp_path.glob("moves/*=*")} == {
        f"best_class={transition[2]}" for transition in transitions
    }


def test_written_rules_match_planned_totals(spark, sample_dir, tmp_path):
    totals = jobs.tiering_rule_plan(spark, sample_dir, str(tmp_path)).collect()
    rules = {
        row.prefix: row.storage_class
        for row in spark.read.parquet(str(tmp_path / "rules")).collect()
    }
    cost_rows = fetch_sql_rows(
        sample_dir, "SELECT prefix, storage_class, dollars FROM prefix_class_costs"
    )
    costs = {(prefix, name): dollars for prefix, name, dollars in cost_rows}
    assert rules and not has_nested_prefixes(rules)
    for total in totals:
        rule_prefixes = [
            prefix for prefix in rules if prefix.split("/")[0] == total.prefix
        ]
        cost_delta = sum(
            1 + costs[prefix, rules[prefix]] - costs[prefix, "standard"]
            for prefix in rule_prefixes
        )
        assert total.planned_dollars == pytest.approx(
            total.standard_dollars + cost_delta
        )


def test_best_disjoint_prefixes_match_brute_force_optimum(spark):
    rng = Random(3)
    prefixes = ["a", "a/b", "a/c", "a/b/d", "a/b/d/e/f", "a/bb", "", "/", "/x"]
    gains = {
        trial: {prefix: float(rng.randint(-2, 9)) for prefix in prefixes}
        for trial in range(25)
    }
    rows = [
        (trial, prefix, gain)
        for trial in gains
        for prefix, gain in gains[trial].items()
    ]
    candidates_df = spark.createDataFrame(rows, "trial int, prefix string, gain double")
    selected_rows = best_disjoint_prefixes(candidates_df, by=["trial"]).collect()
    valid_subsets = [
        subset
        for size in range(len(prefixes))
        for subset in combinations(prefixes, size)
        if not has_nested_prefixes(subset)
    ]
    for trial, gain_by_prefix in gains.items():
        selected_prefixes = [row.prefix for row in selected_rows if row.trial == trial]
        assert not has_nested_prefixes(selected_prefixes)
        assert sum(map(gain_by_prefix.get, selected_prefixes)) == max(
            sum(map(gain_by_prefix.get, subset)) for subset in valid_subsets
        )


def test_rule_impact_matches_sql_with_many_rules_per_prefix(spark, tmp_path):
    rng = Random(5)
    inventory_rows = [
        listed(f"a/{n}", rng.randrange(200), ago(rng.randrange(-20, 600) / 2))
        for n in range(400)
    ]
    thresholds = [(rng.randrange(-5, 300), rng.randrange(200)) for _ in range(300)]
    boundary_thresholds = [
        (-(2**31), 190),
        (2**31 - 1, 0),
        (290, -(2**63)),
        (0, 2**63 - 1),
    ]
    rules = [
        {
            "rule_id": rule_id - 100,
            "key_prefix": rng.choice(["", "", "a/1"]),
            "status": "Enabled",
            "min_age_days": age,
            "min_size": size,
            "target_class": rng.choice(CLASSES[1:]).name,
        }
        for rule_id, (age, size) in enumerate(thresholds + boundary_thresholds)
    ]
    append_parquet_file(tmp_path, "object_inventory", inventory_rows)
    append_parquet_file(tmp_path, "lifecycle_rules", rules)
    impact_df = jobs.lifecycle_rule_impact(spark, str(tmp_path))
    assert_matches_sql(
        impact_df, str(tmp_path), load_specifications()["lifecycle_rule_impact"]
    )


def test_monthly_bill_line_items(spark):
    first_date = date(2025, 8, 24)
    second_date = date(2025, 9, 11)
    third_date = date(2025, 9, 21)
    inventory_df = make_inventory_df(
        spark,
        listed("moved/x", 30 * GIB, delivery_date=first_date),
        *[
            listed("moved/x", 30 * GIB, storageclass="STANDARD_IA", delivery_date=day)
            for day in (second_date, third_date)
        ],
        listed(
            "brief/x",
            30 * GIB,
            datetime(2025, 9, 6),
            storageclass="GLACIER",
            delivery_date=second_date,
        ),
        listed(
            "tiny/x",
            1,
            storageclass="GLACIER_IR",
            islatest="false",
            delivery_date=third_date,
        ),
    )
    download = make_log_row(
        "moved/x", ago(2), bytessent=2 * GIB, remoteip="203.0.113.9", requestid="once"
    )
    log_df = make_access_log_df(
        spark,
        *[download, download, download | {"requestid": "failed", "httpstatus": "503"}],
        make_log_row("moved/x", ago(25), bytessent=GIB),
        make_log_row("moved/x", ago(31), bytessent=GIB),
        make_log_row("brief/x", ago(15), "REST.POST.RESTORE", httpstatus="202"),
        make_log_row("brief/x", ago(12), "REST.DELETE.OBJECT", httpstatus="204"),
        make_log_row("-", ago(3), "REST.GET.BUCKET"),
    )
    expected = [
        (
            "moved",
            10 * 0.022 + 20 * 0.0128,
            (0.01 + 0.004) / 1e4,
            2 * 0.01,
            0.1 / 1e4,
            0.0,
            2 * 0.09,
        ),
        (
            "brief",
            15 * 0.00376,
            0.05 / 1e4,
            30 * 0.01 + 0.5 / 1e4,
            0.0,
            75 * 0.00376,
            0.0,
        ),
        ("tiny", 2**17 / GIB * 0.0041, 0.0, 0.0, 0.0, 0.0, 0.0),
        ("-", 0.0, 0.05 / 1e4, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(
        monthly_bill_estimate(inventory_df, log_df, NOW).select("prefix", *LINE_ITEMS),
        expected,
    )


def test_overwrite_stops_billing_old_version_only_in_unversioned_buckets(spark):
    sundays = [date(2025, 8, 24) + timedelta(weeks=week) for week in range(6)]
    weekly_rows = [
        listed(
            f"{bucket}/x",
            1_000 * GIB,
            f"{day - timedelta(3)}T00:00:00Z",
            bucket=bucket,
            delivery_date=day,
        )
        | {"versionid": str(day) if bucket == "versioned" else ""}
        for day in sundays
        for bucket in ("plain", "versioned")
    ]
    bill_df = monthly_bill_estimate(
        make_inventory_df(spark, *weekly_rows), make_access_log_df(spark), NOW
    )
    # Each of the four overwritten versions is retained for three extra days, until the next inventory snapshot.
    assert_same_rows(
        bill_df.select("prefix", "storage_dollars"),
        [("plain", 22.0), ("versioned", 22.0 * 42 / 30)],
    )


def test_writes_and_deletes_after_latest_inventory_are_prorated(spark):
    unversioned_rows = [
        listed(f"{name}/x", 30 * GIB, bucket="plain", versionid="")
        for name in ("deleted", "over written")
    ]
    inventory_df = make_inventory_df(
        spark,
        *unversioned_rows,
        listed("marked/x", 30 * GIB),
        listed("purged/x", 30 * GIB),
    )
    put = {"operation": "REST.PUT.OBJECT", "objectsize": 60 * GIB}
    delete = {"operation": "REST.DELETE.OBJECT"}
    log_df = make_access_log_df(
        spark,
        *[make_log_row("new/x", ago(2), **put)] * 2,
        make_log_row("over%20written/x", ago(1), bucket_name="plain", **put),
        make_log_row("deleted/x", ago(2), bucket_name="plain", **delete),
        make_log_row("marked/x", ago(2), **delete),
        make_log_row("purged/x", ago(1), versionid="v1", **delete),
    )
    gib_months = {
        "new": 2 * 2,
        "over written": 29 + 2 * 1,
        "deleted": 28,
        "marked": 30,
        "purged": 29,
    }
    bill_df = monthly_bill_estimate(inventory_df, log_df, NOW).select(
        "prefix", "storage_dollars"
    )
    assert_same_rows(
        bill_df, [(prefix, usage * 0.022) for prefix, usage in gib_months.items()]
    )


def test_bill_uses_per_class_rates_and_charges_no_transition_for_misspelled_class(
    spark,
):
    rows = [
        listed(f"{storage_class.name}/x", GIB, storageclass=storage_class.listed_as)
        for storage_class in LISTED_CLASSES
    ]
    rows += [
        row | {"storageclass": "standard", "delivery_date": date(2025, 9, 21)}
        for row in rows
    ]
    overrides = {
        "storageclass": "ONEZONE_IA",
        "storage_per_gib": 0.007,
        "min_stay_days": None,
    }
    pricing = DEFAULT_PRICING.with_terms([overrides])
    bill_df = monthly_bill_estimate(
        make_inventory_df(spark, *rows), make_access_log_df(spark), NOW, pricing
    )
    rates = [0.022, 0.0128, 0.0041, 0.00376, 0.00128, 0.02, 0.007]
    assert_same_rows(
        bill_df.select("prefix", "total_dollars"),
        zip([storage_class.name for storage_class in LISTED_CLASSES], rates),
    )


def test_bill_decodes_prefixes_and_reconciles_with_transfer_by_site(spark, sample_dir):
    bill_rows = jobs.monthly_bill_estimate(spark, sample_dir).collect()
    inventory_prefixes = {
        prefix
        for [prefix] in fetch_sql_rows(sample_dir, "SELECT prefix FROM prefix_sizes")
    }
    assert all(
        row.prefix in inventory_prefixes for row in bill_rows if "%20" in row.prefix
    )
    site_transfer_total = sum(
        row.transfer_dollars
        for row in jobs.outbound_transfer_by_site(spark, sample_dir).collect()
    )
    assert (
        0
        < site_transfer_total
        == pytest.approx(
            sum(row.transfer_dollars for row in bill_rows if row.prefix_level == 1)
        )
    )


def test_payback_uses_storage_classes_from_latest_inventory(spark):
    inventory_df = make_inventory_df(
        spark,
        listed("archived/x", 1_000 * GIB, storageclass="DEEP_ARCHIVE"),
        listed("my mix/warm", 500 * GIB),
        listed("my mix/cold", 500 * GIB, storageclass="GLACIER"),
        listed("gone/x", 1_000 * GIB, delivery_date=date(2025, 9, 21)),
    )
    payback_rows = transition_payback(
        inventory_df,
        make_access_log_df(spark, *[make_log_row("my%20mix/cold")] * 2),
        NOW,
    ).collect()
    by_transition = {(row.prefix, row.storage_class): row for row in payback_rows}
    assert {row.prefix for row in payback_rows} == {"archived", "my mix"}
    assert {
        (row.move_dollars, row.monthly_saving_dollars)
        for row in payback_rows
        if row.prefix == "archived"
    } == {(0, 0)}
    assert all(row.storage_saving_dollars < row.current_dollars for row in payback_rows)
    to_standard_ia = by_transition["my mix", "standard_ia"]
    to_deep_archive = by_transition["my mix", "glacier_deep_archive"]
    assert (
        to_standard_ia.move_dollars,
        to_standard_ia.monthly_saving_dollars,
    ) == pytest.approx((0.1 / 1e4, 11 - 6.4))
    assert to_deep_archive.monthly_saving_dollars == pytest.approx(
        11 + 1.88 - 1.28 - (500 * 0.01 + 0.5 / 1e4)
    )


def simulate_annual_cost(
    objects: list[tuple[int, int, int]], schedule: tuple[int, ...]
) -> float:
    """Return the annual cost of unread objects, each given as (size, age, current storage class index)."""
    dollars = 0.0
    for size, age, current_index in objects:
        daily_classes = [
            CLASSES[
                max(current_index, schedule[bisect_right(BAND_STARTS, age + day) - 1])
            ]
            for day in range(365)
        ]
        target_classes = [
            new
            for old, new in pairwise([CLASSES[current_index], *daily_classes])
            if new is not old
        ]
        dollars += sum(
            size / GIB * storage_class.storage_per_gib / 30
            for storage_class in daily_classes
        )
        dollars += sum(
            storage_class.transitions_per_10k / 1e4 for storage_class in target_classes
        )
    return dollars


def test_policy_cost_matches_simulated_annual_cost(spark):
    objects = [
        (900 * GIB, 100, 0),
        (50 * GIB, 400, 1),
        (70 * GIB, 500, 4),
        (2**17, 1_000, 0),
    ]
    inventory_rows = [
        listed(f"old/{age}", size, ago(age), storageclass=CLASSES[index].listed_as)
        for size, age, index in objects
    ]
    ineligible_rows = [
        listed("old/too small", 5),
        listed("old/no time", GIB, None),
        listed("at the root", 900 * GIB),
        listed("archived/x", 900 * GIB, storageclass="DEEP_ARCHIVE"),
    ]
    inventory_df = make_inventory_df(
        spark, *inventory_rows, *inventory_rows, *ineligible_rows
    )
    policy_df = lifecycle_policy_search(inventory_df, make_access_log_df(spark), NOW)
    later_bands = product(range(len(CLASSES)), repeat=len(BAND_STARTS) - 1)
    annual_costs = [
        simulate_annual_cost(objects, (0, *rest))
        for rest in later_bands
        if list(rest) == sorted(rest)
    ]
    rules_df = policy_df.select(
        "key_prefix", "current_dollars", "expected_dollars"
    ).distinct()
    assert_same_rows(rules_df, [("old/", annual_costs[0], min(annual_costs))])


@pytest.fixture(scope="module")
def three_habits(spark):
    """Return inventory and log DataFrames for three folders with different access patterns.

    Each folder gets an object every ten days. Its objects are never read, read at all ages,
    or read only while under 60 days old.
    """
    ages = range(5, 400, 10)
    sizes = {"unread": 90 * GIB, "very busy": 90 * GIB, "fading": 50 * GIB}
    inventory_rows = [
        listed(f"all/{name}/{age}", size, ago(age))
        for name, size in sizes.items()
        for age in ages
    ]
    reads = [(age, days_ago) for age in ages for days_ago in range(1, min(age, 90), 3)]
    log_rows = [
        make_log_row(f"all/very%20busy/{age}", ago(days_ago)) for age, days_ago in reads
    ]
    log_rows += [
        make_log_row(f"all/fading/{age}", ago(days_ago))
        for age, days_ago in reads
        if age - days_ago < 60
    ]
    return make_inventory_df(spark, *inventory_rows), make_access_log_df(
        spark, *log_rows
    )


def test_policy_transitions_objects_after_reads_stop(three_habits):
    transitions = get_transitions_by_prefix(
        lifecycle_policy_search(*three_habits, NOW).collect()
    )
    assert set(transitions) == {"all/unread/", "all/fading/"}
    assert transitions["all/unread/"] == [(30, "glacier_deep_archive")]
    assert transitions["all/fading/"][0][0] == 60


def test_policy_respects_rule_limit_and_allowed_classes(three_habits):
    policy = lifecycle_policy_search(
        *three_habits, NOW, max_rules=1, classes=ONLINE_CLASSES
    ).collect()
    assert get_transitions_by_prefix(policy) == {
        "all/unread/": [(30, "glacier_instant_retrieval")]
    }


def test_policy_uses_per_bucket_reads_and_keeps_rules_with_small_savings(spark):
    inventory_rows = [
        listed(f"{name}/x", 2**20, bucket=bucket)
        for name in "ab"
        for bucket in ("main", "replica")
    ]
    log_df = make_access_log_df(
        spark, *[make_log_row("a/x", ago(day)) for day in range(1, 90)]
    )
    policy = lifecycle_policy_search(
        make_inventory_df(spark, *inventory_rows), log_df, NOW, max_rules=2
    ).collect()
    assert {(row.bucket, row.key_prefix) for row in policy} == {
        ("main", "b/"),
        ("replica", "a/"),
        ("replica", "b/"),
    }


@pytest.mark.parametrize("max_rules", [1, 4])
def test_rules_within_budget_match_brute_force_optimum(spark_at_scale, max_rules):
    rng = Random(6)
    prefixes = [
        "/".join(path)
        for depth in (1, 2, 3)
        for path in product(["", "b"], repeat=depth)
    ] + ["b/b/b/c/d"]
    trials = {
        str(trial): {
            prefix: rng.uniform(-300, 3_000) / 1.8 ** prefix.count("/")
            for prefix in prefixes
        }
        for trial in range(30)
    }
    rows = [
        (trial, prefix, dollars)
        for trial, savings in trials.items()
        for prefix, dollars in savings.items()
    ]
    candidates_df = spark_at_scale.createDataFrame(
        rows, "bucket string, prefix string, saving double"
    )
    selected_rows = select_rules_within_budget(candidates_df, max_rules).collect()
    valid_subsets = [
        subset
        for size in range(max_rules + 1)
        for subset in combinations(prefixes, size)
        if not has_nested_prefixes(subset)
    ]
    for trial, savings in trials.items():
        selected_prefixes = [row.prefix for row in selected_rows if row.bucket == trial]
        assert len(selected_prefixes) <= max_rules and not has_nested_prefixes(
            selected_prefixes
        )
        assert sum(map(savings.get, selected_prefixes)) == pytest.approx(
            max(sum(map(savings.get, subset)) for subset in valid_subsets)
        )


def test_rule_budget_is_fully_used_when_candidates_tie(spark_at_scale):
    folders = [("main", f"f{folder}", 1_000.0) for folder in range(50)]
    children = [
        ("main", f"f{folder}/{child}", 500.0) for folder in range(50) for child in "abc"
    ]
    candidates_df = spark_at_scale.createDataFrame(
        folders + children, "bucket string, prefix string, saving double"
    )
    selected_rows = select_rules_within_budget(candidates_df, 100).collect()
    assert (len(selected_rows), sum(row.saving for row in selected_rows)) == (
        100,
        62_500,
    )


def test_august_policy_reduces_cost_in_september_backtest(spark, large_sample_dir):
    tables = TableCatalog(spark, large_sample_dir)
    policy = lifecycle_policy_search(
        tables.inventory.filter("delivery_date < '2025-09-01'"), tables.log, ago(30)
    )
    policy = policy.collect()
    rules_by_bucket = {
        row.bucket: get_transitions_by_prefix(policy, row.bucket) for row in policy
    }
    classes_by_name = {
        name: storage_class
        for storage_class in CLASSES
        for name in (storage_class.name, storage_class.listed_as)
    }
    september_query = """
        SELECT bucket, key, bytes, DATE '2025-09-15' - modified::DATE, storageclass, read_count
        FROM listing JOIN object_months USING (key)
        WHERE live AND delivery_date = '2025-08-31' AND bytes >= 131072 AND modified IS NOT NULL"""

    def calculate_monthly_cost(storage_class, size: int, reads: int) -> float:
        per_gib = (
            storage_class.storage_per_gib + reads * storage_class.retrieval_per_gib
        )
        return size / GIB * per_gib + reads / 1e4 * storage_class.per_10k_reads

    baseline_cost = policy_cost = 0.0
    for bucket, key, size, age, class_name, reads in fetch_sql_rows(
        large_sample_dir, september_query
    ):
        current_class, rules = classes_by_name.get(
            class_name, CLASSES[0]
        ), rules_by_bucket.get(bucket, {})
        eligible_classes = [
            classes_by_name[name]
            for prefix in rules
            if key.startswith(prefix)
            for min_age, name in rules[prefix]
            if age >= min_age
        ]
        baseline_cost += calculate_monthly_cost(current_class, size, reads)
        policy_cost += calculate_monthly_cost(
            max([current_class, *eligible_classes], key=CLASSES.index), size, reads
        )
    assert policy_cost < 0.9 * baseline_cost


def test_policy_for_sample_tables_produces_valid_lifecycle_configuration(
    spark, large_sample_dir, tmp_path
):
    policy = jobs.lifecycle_policy_search(
        spark, large_sample_dir, str(tmp_path), max_rules=40
    ).collect()
    buckets = {row.bucket for row in policy}
    classes_by_name = {storage_class.name: storage_class for storage_class in CLASSES}
    assert len(buckets) > 1 and all(
        row.expected_dollars < row.current_dollars for row in policy
    )
    for bucket in buckets:
        rules = get_transitions_by_prefix(policy, bucket)
        assert len(rules) <= 40 and not has_nested_prefixes(
            [prefix[:-1] for prefix in rules]
        )
        for transitions in rules.values():
            for (age, name), (next_age, next_name) in pairwise(transitions):
                assert next_age - age >= classes_by_name[name].min_stay_days
                assert (
                    classes_by_name[next_name].storage_per_gib
                    < classes_by_name[name].storage_per_gib
                )

        [config_path] = tmp_path.glob(f"configuration/bucket={bucket}/*.json")
        written_rules = {
            rule["Filter"]["And"]["Prefix"]: [
                (step["Days"], step["StorageClass"]) for step in rule["Transitions"]
            ]
            for rule in json.loads(config_path.read_text())["Rules"]
        }
        assert written_rules == {
            prefix: [
                (age, classes_by_name[name].listed_as) for age, name in rules[prefix]
            ]
            for prefix in rules
        }
