"""Read and parse server access logs delivered as text files, one request per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.functions.parsing import (
    prevent_inlining,
    signed_number_sql,
    string_literal_sql,
)
from tierscope.sources.schemas import (
    CONNECTION_COLUMNS,
    LOG_COLUMNS,
    LOG_NUMBER_COLUMNS,
    REQUEST_COLUMNS,
)
from tierscope.sources.text_files import read_lines

# Regex for each field. Fields are separated by one space; those not listed here use the unquoted pattern.
_UNQUOTED_PATTERN = "[^ ]*"
_QUOTED_PATTERN = '"[^"]*"|-'
_FIELD_PATTERNS = {
    "requestdatetime": ".*?",
    "request_uri": _QUOTED_PATTERN,
    "httpstatus": "-|[0-9]*",
    "useragent": _QUOTED_PATTERN,
}
_BRACKETED_COLUMN = "requestdatetime"


def _build_line_pattern(columns: Sequence[str]) -> str:
    """Build the regex for a log line, capturing each of `columns` and the space after the request fields.

    The connection fields match only if all are present, and the captured space distinguishes missing
    fields from empty ones. Any text after the last field is ignored.
    """

    def build_field_pattern(name: str) -> str:
        group = f"({'' if name in columns else '?:'}{_FIELD_PATTERNS.get(name, _UNQUOTED_PATTERN)})"
        return rf"\[{group}\]" if name == _BRACKETED_COLUMN else group

    return f"(?s)^{' '.join(map(build_field_pattern, REQUEST_COLUMNS))}(?:( ){' '.join(map(build_field_pattern, CONNECTION_COLUMNS))})?.*"


def _get_capture_group_names(columns: Sequence[str]) -> list[str]:
    return [
        name
        for name in (*REQUEST_COLUMNS, "space", *CONNECTION_COLUMNS)
        if name in (*columns, "space")
    ]


def log_fields_sql(columns: Sequence[str] = LOG_COLUMNS) -> str:
    """Return SQL extracting all capture groups of `line` in one match, delimited by newlines (no line contains one)."""
    replacement = string_literal_sql(
        "\n".join(
            f"${index + 1}" for index in range(len(_get_capture_group_names(columns)))
        )
    )
    return rf"split(regexp_replace(line, {string_literal_sql(_build_line_pattern(columns))}, {replacement}), '\n')"


def log_columns_sql(columns: Sequence[str] = LOG_COLUMNS) -> list[str]:
    """Return SQL expressions that select `columns` from the capture groups in `fields`."""
    group_names = _get_capture_group_names(columns)

    def build_column_sql(name: str) -> str:
        is_present_sql = f"size(fields) = {len(group_names)}"
        if name in CONNECTION_COLUMNS:
            is_present_sql += f" AND fields[{group_names.index('space')}] = ' '"
        field_sql = f"IF({is_present_sql}, fields[{group_names.index(name)}], NULL)"
        return signed_number_sql(field_sql) if name in LOG_NUMBER_COLUMNS else field_sql

    return [f"{build_column_sql(name)} AS {name}" for name in columns]


def parse_log_lines(
    lines: DataFrame, columns: Sequence[str] = LOG_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each `line` into the log `columns`, preceded by the passthrough columns in `keep`.

    Malformed lines produce nulls. Values are not trimmed or decoded, `-` stays `-`,
    and quoted fields keep their quotes.
    """
    tokenized = lines.select(
        *keep, prevent_inlining(F.expr(log_fields_sql(columns))).alias("fields")
    )
    return tokenized.selectExpr(*keep, *log_columns_sql(columns))


def is_malformed() -> Column:
    """Return a predicate that is true for rows parsed from malformed lines."""
    return F.col("requestdatetime").isNull()


def read_access_logs(
    spark: SparkSession,
    path: str,
    *,
    columns: Sequence[str] = LOG_COLUMNS,
    name: str | None = None,
) -> DataFrame:
    """Read the log files under `path`, optionally registering the result as the temp view `name`.

    Spark cannot push column pruning into a regex, so requesting only a few `columns` saves up to half the work.
    """
    log = parse_log_lines(read_lines(spark, path), columns)
    if name:
        log.createOrReplaceTempView(name)
    return log
