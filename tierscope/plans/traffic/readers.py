"""Analyses of requesters: who to consult before migrating data, their access patterns, and outdated clients."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.keys import folder
from tierscope.functions.numbers import safe_divide, sum_or_zero
from tierscope.functions.parsing import request_time
from tierscope.functions.prices import STANDARD_IA
from tierscope.functions.times import (
    MONTH_DAYS,
    QUARTER_DAYS,
    to_calendar_date,
    days_before,
    epoch_seconds,
    floor_to_multiple,
    from_epoch_seconds,
)
from tierscope.operators.graphs import connected_components
from tierscope.operators.joins import lookup_join, salted_join, salt_bucket_count
from tierscope.operators.objects import current_objects
from tierscope.operators.requests import (
    NO_VALUE,
    has_value,
    keyed_reads,
    or_dash,
    filter_reads,
    reads_in_period,
)
from tierscope.sources.workspace import materialize

SESSION_GAP_SECONDS = 1_800
OLD_TLS_VERSIONS = ("TLSv1", "TLSv1.1")
OLD_SIGNATURE = "SigV2"

_CLIENT_COLUMNS = ["requester", "remoteip"]


def folder_readers(inventory: DataFrame, log: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate the last quarter's reads by folder and requester, with what they would cost in Standard-IA."""
    reads_per_key = (
        reads_in_period(log, days_before(as_of, QUARTER_DAYS))
        .groupBy("key", or_dash("requester"))
        .agg(F.count("*").alias("reads"), F.max("request_ts").alias("last_read_ts"))
    )
    requester_totals = materialize(
        salted_join(
            reads_per_key,
            current_objects(inventory),
            ["key"],
            skew_from=filter_reads(log),
        )
        .groupBy(folder(), "requester")
        .agg(
            F.sum("reads").alias("read_count"),
            F.count("*").alias("object_count"),
            sum_or_zero(F.expr("reads * size")).alias("read_bytes"),
            F.max("last_read_ts").alias("last_read_ts"),
        )
    )
    folder_totals = requester_totals.groupBy("folder").agg(
        F.sum("read_count").alias("folder_reads")
    )
    return salted_join(requester_totals, folder_totals, ["folder"]).select(
        *requester_totals.columns,
        safe_divide("read_count", "folder_reads").alias("read_share"),
        STANDARD_IA.read_dollars(F.col("read_count"), F.col("read_bytes")).alias(
            "standard_ia_dollars"
        ),
    )


def _build_salted_read_spans(log: DataFrame, slot_seconds: int) -> DataFrame:
    """Return the `first` and `last` read second per client, key and time slot, with a salt (`slice`).

    A high-volume client's keys are salted to bound partition size. The client's overall span in each slot
    is replicated to all its salt buckets as a null-key row, so every bucket sees the same inactivity gaps.
    """
    request_second = epoch_seconds("request_ts")
    spans = (
        keyed_reads(log)
        .groupBy(
            *map(or_dash, _CLIENT_COLUMNS),
            floor_to_multiple(request_second, slot_seconds).alias("slot"),
            "key",
        )
        .agg(
            F.min(request_second).alias("first"),
            F.max(request_second).alias("last"),
            F.count("*").alias("reads"),
            sum_or_zero("bytessent").alias("sent_bytes"),
        )
    )
    num_salts = salt_bucket_count(
        log.select(*map(or_dash, _CLIENT_COLUMNS)), _CLIENT_COLUMNS
    )
    if num_salts is None:
        return spans.withColumn("slice", F.lit(0))
    spans = materialize(spans)
    client_spans = (
        spans.filter(num_salts > 1)
        .groupBy(*_CLIENT_COLUMNS, "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return spans.withColumn("slice", F.pmod(F.hash("key"), num_salts)).unionByName(
        client_spans.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
        ),
        allowMissingColumns=True,
    )


def reader_sessions(
    log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each client's reads, starting a new session after more than `gap_seconds` of inactivity.

    Reads within one time slot of `gap_seconds` always belong to the same session, so they are pre-aggregated.
    """
    client_window = Window.partitionBy(*_CLIENT_COLUMNS, "slice").orderBy("first")
    idle_seconds = F.col("first") - F.max("last").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_sessions = (
        _build_salted_read_spans(log, gap_seconds)
        .withColumn(
            "opens", F.when(idle_seconds <= gap_seconds, None).otherwise(F.col("first"))
        )
        .withColumn("start", F.max("opens").over(client_window))
        .groupBy(*_CLIENT_COLUMNS, "slice", "start")
        .agg(
            F.max("last").alias("last"),
            F.sum("reads").alias("read_count"),
            F.count_distinct("key").alias("key_count"),
            F.sum("sent_bytes").alias("sent_bytes"),
        )
    )
    return partial_sessions.groupBy(
        *_CLIENT_COLUMNS, from_epoch_seconds(F.col("start")).alias("start_ts")
    ).agg(
        from_epoch_seconds(F.max("last")).alias("end_ts"),
        *[
            F.sum(name).alias(name)
            for name in ("read_count", "key_count", "sent_bytes")
        ],
    )


def repeated_downloads(log: DataFrame, as_of: datetime) -> DataFrame:
    """Count the last 30 days' downloads that a client-side cache would have avoided, per folder and requester.

    A full download is a repeat if the same client fetched the same key, at the same size, earlier
    that day. Duplicate log records do not count as repeats. Requesters without repeats are excluded.
    """
    full_gets = log.filter(
        "operation = 'REST.GET.OBJECT' AND httpstatus = '200' AND bytessent > 0"
    )
    downloads = keyed_reads(full_gets, days_before(as_of, MONTH_DAYS), as_of).select(
        "key",
        or_dash("requester"),
        or_dash("remoteip"),
        "bytessent",
        "request_ts",
        "requestid",
    )
    return (
        downloads.distinct()
        .groupBy(
            "key", "requester", "remoteip", "bytessent", to_calendar_date("request_ts")
        )
        .count()
        .groupBy(folder(), "requester")
        .agg(
            F.expr("sum(count) AS download_count"),
            F.expr("sum(count - 1) AS repeat_count"),
            F.expr("sum(count * bytessent) AS sent_bytes"),
            F.expr("sum((count - 1) * bytessent) AS repeated_bytes"),
        )
        .filter("repeat_count > 0")
    )


def shared_reader_groups(log: DataFrame) -> DataFrame:
    """Group folders into connected components, linked by the non-anonymous requesters that download from them."""
    downloads = log.filter(
        "operation = 'REST.GET.OBJECT' AND httpstatus IN ('200', '206')"
    )
    # Prefix node IDs with their type so a folder and a requester with the same name do not collide.
    edges = downloads.filter(has_value("key") & has_value("requester")).select(
        F.concat(F.lit("f"), folder()).alias("a"),
        F.concat(F.lit("r"), "requester").alias("b"),
    )
    nodes = connected_components(edges).selectExpr(
        "component", "IF(startswith(node, 'f'), substr(node, 2), NULL) AS folder"
    )
    component_stats = nodes.groupBy("component").agg(
        F.min("folder").alias("group_id"),
        F.count("folder").alias("group_folders"),
        F.count_if(F.col("folder").isNull()).alias("group_requesters"),
    )
    return lookup_join(
        nodes.filter("folder IS NOT NULL"), component_stats, ["component"]
    ).drop("component")


def outdated_client_audit(log: DataFrame) -> DataFrame:
    """Return clients that still use deprecated TLS, no TLS, or the legacy signature version."""
    violations = {
        "old_tls_count": F.col("tlsversion").isin(*OLD_TLS_VERSIONS),
        "plain_count": F.col("tlsversion") == NO_VALUE,
        "old_signature_count": F.col("sigv") == OLD_SIGNATURE,
    }
    is_outdated = (
        violations["old_tls_count"]
        | violations["plain_count"]
        | violations["old_signature_count"]
    )
    outdated_client_ip = F.when(
        is_outdated & (F.col("remoteip") != NO_VALUE), F.col("remoteip")
    )
    return (
        log.filter("tlsversion IS NOT NULL")
        .groupBy(or_dash("requester"), or_dash("useragent"))
        .agg(
            F.count("*").alias("request_count"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ],
            F.count_distinct(outdated_client_ip).alias("address_count"),
            F.max(F.when(is_outdated, request_time())).alias("last_outdated_ts"),
        )
        .filter(f"{' + '.join(violations)} > 0")
    )
