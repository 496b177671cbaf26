"""Validate inventory rows and log lines, quarantining invalid records so that none are silently dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.functions.parsing import (
    prevent_inlining,
    modification_time,
    request_time,
    unsigned_number,
)
from tierscope.sources.access_logs import is_malformed, parse_log_lines
from tierscope.sources.schemas import LOG_COLUMNS
from tierscope.sources.workspace import materialize

OK = "ok"
MALFORMED = "malformed"
BAD_TIME = "bad_time"


def with_verdict(inventory: DataFrame) -> DataFrame:
    """Add a `verdict` column with each inventory row's first failed check, or `ok` if all checks pass."""
    flags_valid = F.expr(
        "islatest IN ('true', 'false') AND isdeletemarker IN ('true', 'false')"
    )
    verdict = (
        F.when(F.expr("coalesce(key, '') = ''"), "no_key")
        .when(~F.coalesce(flags_valid, F.lit(False)), "bad_flag")
        .when(modification_time().isNull(), BAD_TIME)
        .when(
            (F.col("isdeletemarker") == "false") & unsigned_number("size").isNull(),
            "bad_size",
        )
        .otherwise(OK)
    )
    return inventory.withColumn("verdict", prevent_inlining(verdict))


def validate_inventory(
    inventory: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write typed valid rows and raw invalid rows to new directories. Return counts per delivery and verdict.

    `repeated_rows` counts exact duplicates, excluding the first occurrence.
    """
    classified = with_verdict(inventory)
    typed_columns = {
        "islatest": F.col("islatest") == "true",
        "isdeletemarker": F.col("isdeletemarker") == "true",
        "size": unsigned_number("size"),
        "lastmodifieddate": modification_time(),
    }
    valid_rows = (
        classified.filter(F.col("verdict") == OK)
        .drop("verdict")
        .withColumns(typed_columns)
    )
    valid_rows.withColumnRenamed("lastmodifieddate", "lastmodified_ts").write.parquet(
        clean_path
    )
    classified.filter(F.col("verdict") != OK).write.parquet(quarantine_path)

    distinct_rows = with_verdict(inventory.groupBy(*inventory.columns).count())
    return distinct_rows.groupBy("delivery_date", "verdict").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.col("count") - 1).alias("repeated_rows"),
    )


def classify_log_lines(
    lines: DataFrame, columns: Sequence[str] = LOG_COLUMNS
) -> DataFrame:
    """Parse raw log lines and add `request_ts` and a failure `reason`, which is null for valid lines."""
    parsed = parse_log_lines(lines, columns, keep=lines.columns).withColumn(
        "request_ts", request_time()
    )
    return parsed.withColumn(
        "reason",
        F.when(is_malformed(), MALFORMED).when(F.col("request_ts").isNull(), BAD_TIME),
    )


def validate_log_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write invalid lines with their file, line number and reason to a new directory. Return counts per file.

    To parse only once, a single aggregation retains each invalid line and collapses valid lines to one row per file.
    """
    is_invalid = F.col("reason").isNotNull()
    quarantine_columns = [
        F.when(is_invalid, F.col(name)).alias(name) for name in ("line_no", "line")
    ]
    line_counts = materialize(
        classify_log_lines(lines, ["requestdatetime", "hostid"])
        .groupBy("file_name", *quarantine_columns, "reason")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(~is_invalid & F.col("hostid").isNull()).alias("old_format"),
            F.count_if(~is_invalid & ~F.col("requestdatetime").endswith("+0000")).alias(
                "with_offset"
            ),
        )
    )
    line_counts.filter(is_invalid).select(
        "file_name", "line_no", "reason", "line"
    ).write.parquet(quarantine_path)
    return line_counts.groupBy("file_name").agg(
        F.sum("lines").alias("line_count"),
        F.expr(f"sum(IF(reason = '{MALFORMED}', lines, 0)) AS malformed_lines"),
        F.expr(f"sum(IF(reason = '{BAD_TIME}', lines, 0)) AS bad_time_lines"),
        F.expr("sum(IF(reason IS NULL, lines, 0)) AS good_lines"),
        F.sum("old_format").alias("old_format_lines"),
        F.sum("with_offset").alias("offset_lines"),
        F.min("line_no").alias("first_bad_line"),
    )
