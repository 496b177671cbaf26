"""Write activity derived from the access log: abandoned multipart uploads and copy lineage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.functions.numbers import sum_or_zero
from tierscope.functions.parsing import extract_query_parameter, request_time
from tierscope.functions.prices import STANDARD
from tierscope.functions.times import timestamp_literal, days_before
from tierscope.operators.graphs import find_chain_roots
from tierscope.operators.joins import salted_join
from tierscope.operators.requests import has_value
from tierscope.sources.workspace import materialize

# A multipart upload with no new part for this many days is considered abandoned.
ABANDONED_AFTER_DAYS = 7

_COPY_TARGET = "REST.COPY.OBJECT"
_COPY_SOURCE = "REST.COPY.OBJECT_GET"


def abandoned_multipart_uploads(
    log: DataFrame, as_of: datetime, idle_days: int = ABANDONED_AFTER_DAYS
) -> DataFrame:
    """Return idle multipart uploads never completed or aborted. They are billed but absent from the inventory."""
    is_part_upload = F.expr("operation = 'REST.PUT.PART' AND httpstatus = '200'")
    closes_upload = F.expr(
        "operation IN ('REST.POST.UPLOAD', 'REST.DELETE.UPLOAD') AND httpstatus IN ('200', '204')"
    )
    events = log.filter((F.col("key") != "") & (is_part_upload | closes_upload)).select(
        "key",
        extract_query_parameter("request_uri", "uploadId").alias("upload_id"),
        F.when(
            is_part_upload, extract_query_parameter("request_uri", "partNumber")
        ).alias("piece"),
        request_time().alias("request_ts"),
        closes_upload.alias("closes"),
        "objectsize",
    )
    is_valid_part = F.expr("piece IS NOT NULL AND request_ts IS NOT NULL")
    parts = events.groupBy("key", "upload_id", "piece").agg(
        F.max(F.when(is_valid_part, F.col("request_ts"))).alias("sent_ts"),
        F.max(F.when(is_valid_part, F.col("objectsize"))).alias("size"),
        F.bool_or("closes").alias("closes"),
    )
    uploads = parts.groupBy("key", "upload_id").agg(
        F.count("sent_ts").alias("piece_count"),
        sum_or_zero("size").alias("total_bytes"),
        F.max("sent_ts").alias("last_piece_ts"),
        F.bool_or("closes").alias("closed"),
    )
    return (
        uploads.filter("upload_id IS NOT NULL AND NOT closed")
        .filter(
            F.col("last_piece_ts") < timestamp_literal(days_before(as_of, idle_days))
        )
        .drop("closed")
        .withColumn("dollars", STANDARD.storage_dollars("total_bytes"))
    )


def _get_copy_parents(log: DataFrame) -> DataFrame:
    """Return each copied `node` with its `parent`, the source of its earliest copy.

    The source and target records of a copy share a request ID, but IDs may be reused. A target needs
    only the smallest source key other than its own, so keeping the two smallest per ID is enough.
    """
    operation = F.col("operation")
    copies = log.filter(
        operation.isin(_COPY_TARGET, _COPY_SOURCE) & (F.col("httpstatus") == "200")
    )
    valid_copies = copies.filter(has_value("requestid") & has_value("key"))
    records = materialize(
        valid_copies.select(
            "operation", "requestid", "key", request_time().alias("request_ts")
        )
    )
    sources = records.filter(operation == _COPY_SOURCE).select("requestid", "key")
    min_source_keys = sources.groupBy("requestid").agg(F.min("key").alias("smallest"))
    parent_candidates = (
        salted_join(sources, min_source_keys, ["requestid"])
        .groupBy("requestid", "smallest")
        .agg(F.expr("min(IF(key > smallest, key, NULL)) AS runner_up"))
    )
    targets = records.filter(
        (operation == _COPY_TARGET) & F.col("request_ts").isNotNull()
    )
    return (
        salted_join(targets, parent_candidates, ["requestid"])
        .selectExpr(
            "key AS node",
            "request_ts",
            "IF(smallest = key, runner_up, smallest) AS parent",
        )
        .filter("parent IS NOT NULL")
        .groupBy("node")
        .agg(F.min(F.struct("request_ts", "parent"))["parent"].alias("parent"))
    )


def copy_lineage(log: DataFrame) -> DataFrame:
    """Return each copied object with its direct source and the root of its copy chain."""
    return find_chain_roots(_get_copy_parents(log)).toDF(
        "key", "parent_key", "origin_key", "hops"
    )
