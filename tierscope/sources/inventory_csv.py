"""Read and parse object inventories delivered as CSV files.

A field is either unquoted (no separator, quote or escape) or fully quoted, in which case the escape
character precedes a quote or itself. Spark's CSV reader would parse malformed lines permissively, such
as one truncated mid-key, and produce spurious objects. This parser drops or flags them instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.functions.parsing import prevent_inlining, string_literal_sql
from tierscope.sources.schemas import INVENTORY_COLUMNS
from tierscope.sources.text_files import read_lines, read_lines_without_header


def _escape_regex_char(character: str) -> str:
    return rf"\x{{{ord(character):x}}}"


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options for an inventory. If embedded quotes are doubled, set `escape` to the quote character."""

    separator: str = ","
    quote: str = '"'
    escape: str = "\\"

    def __post_init__(self) -> None:
        lengths = {len(self.separator), len(self.quote), len(self.escape)}
        if lengths != {1} or self.separator in (self.quote, self.escape):
            raise ValueError(
                "Separator, quote and escape are single characters, and the separator is neither other"
            )

    def fields_sql(self) -> str:
        """Return SQL that splits `line` into fields without enclosing quotes, or yields null if it is malformed."""
        separator, quote, escape = map(
            _escape_regex_char, (self.separator, self.quote, self.escape)
        )
        quoted = f"(?:[^{quote}{escape}]++|{escape}[{quote}{escape}])*+"
        unquoted = f"[^{separator}{quote}{escape}]*+"

        def build_match_sql(content_pattern: str) -> str:
            field_pattern = f"(?:{quote}{content_pattern}{quote}|{unquoted})"
            return "line RLIKE " + string_literal_sql(
                rf"^{field_pattern}(?:{separator}{field_pattern})*+\z"
            )

        # Fast path: most lines have no separators or quotes embedded in their fields.
        split_sql = f"split(replace(line, {string_literal_sql(self.quote)}), {string_literal_sql(self._separator_pattern())})"
        extract_pattern = string_literal_sql(
            f"{quote}?((?<={quote}){quoted}|{unquoted}){quote}?{separator}"
        )
        extract_sql = f"regexp_extract_all(line || {string_literal_sql(self.separator)}, {extract_pattern}, 1)"
        return f"CASE WHEN {build_match_sql(unquoted)} THEN {split_sql} WHEN {build_match_sql(quoted)} THEN {extract_sql} END"

    def _separator_pattern(self) -> str:
        """Return the separator in a form that lets Java's `String.split` skip regex compilation."""
        return self.separator if self.separator.isalnum() else "\\" + self.separator

    def columns_sql(self) -> list[str]:
        """Return SQL that selects the eight inventory columns from `fields`. Empty and missing fields are null."""
        escape = string_literal_sql(self.escape)
        escape_pattern = string_literal_sql(f"{_escape_regex_char(self.escape)}(.)")
        field_exprs = {
            name: f"get(fields, {position})"
            for position, name in enumerate(INVENTORY_COLUMNS)
        }
        return [
            f"CASE WHEN contains({expr}, {escape}) THEN regexp_replace({expr}, {escape_pattern}, '$1')"
            f" WHEN {expr} <> '' THEN {expr} END AS {name}"
            for name, expr in field_exprs.items()
        ]


def parse_inventory_lines(
    lines: DataFrame, dialect: CsvDialect = CsvDialect(), bad_lines: bool = False
) -> DataFrame:
    """Parse each well-formed `line` into the eight inventory columns. See `read_inventory` for `bad_lines`."""
    tokenized = lines.filter("line <> ''").select(
        "line", prevent_inlining(F.expr(dialect.fields_sql())).alias("fields")
    )
    if bad_lines:
        return tokenized.selectExpr(
            *dialect.columns_sql(), "IF(fields IS NULL, line, NULL) AS bad_line"
        )
    return tokenized.filter("fields IS NOT NULL").selectExpr(*dialect.columns_sql())


def read_inventory(
    spark: SparkSession,
    path: str,
    *,
    header: bool = True,
    dialect: CsvDialect = CsvDialect(),
    bad_lines: bool = False,
    name: str | None = None,
) -> DataFrame:
    """Read the inventory files under `path` as eight string columns, optionally registering the temp view `name`.

    With `header`, the first line of each file is skipped regardless of its content. With `bad_lines`, each
    malformed line is kept as a row of eight nulls, with its raw text in a ninth column, `bad_line`.
    """
    lines = (
        read_lines_without_header(spark, path) if header else read_lines(spark, path)
    )
    inventory = parse_inventory_lines(lines, dialect, bad_lines)
    if name:
        inventory.createOrReplaceTempView(name)
    return inventory
