"""Parse inventory and access log string fields into typed values.

Each parser accepts one exact format and returns null for anything else. Spark's casts are more
lenient (they trim whitespace and accept partial dates), so a regex validates the input to every cast.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierscope.functions.times import EPOCH_SQL

_YEAR = "(?!0000)[0-9]{4}"
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_PREFILTER_LOOKBACK_MONTHS = 120
_ISO_TIME_PATTERN = (
    rf"^{_YEAR}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]{{1,6}})?"
    r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))\z"
)
_REQUEST_TIME_PATTERN = rf"(?s)^[0-9][0-9]?/[A-Za-z]{{3}}/{_YEAR}:[0-9][0-9]?:[0-9][0-9]?:[0-9][0-9]?.{{6}}\z"
_PADDED_REQUEST_TIME_PATTERN = (
    rf"^\d\d/[A-Z][a-z][a-z]/{_YEAR}:\d\d:\d\d:\d\d .\d\d\d\d\z"
)
_LOG_FILE_TIME_PATTERN = rf"({_YEAR}(?:-[0-9]{{2}}){{5}})-[A-Za-z0-9]+\z"

# Match strings whose percent escapes all form valid UTF-8 byte sequences (RFC 3629, section 4).
_UTF8_CONTINUATION_PATTERN = "%[89AB][0-9A-F]"
_UTF8_ESCAPE_PATTERN = "|".join(
    [
        "%[0-7][0-9A-F]",
        f"%(?:C[2-9A-F]|D[0-9A-F]){_UTF8_CONTINUATION_PATTERN}",
        f"%(?:E0%[AB][0-9A-F]|ED%[89][0-9A-F]|E[1-9ABCEF]{_UTF8_CONTINUATION_PATTERN}){_UTF8_CONTINUATION_PATTERN}",
        f"%(?:F0%[9AB][0-9A-F]|F4%8[0-9A-F]|F[1-3]{_UTF8_CONTINUATION_PATTERN}){_UTF8_CONTINUATION_PATTERN}{_UTF8_CONTINUATION_PATTERN}",
    ]
)
_URL_DECODABLE_PATTERN = rf"(?i)^(?:[^%]++|{_UTF8_ESCAPE_PATTERN})*+\z"


def string_literal_sql(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def unsigned_number_sql(column: str) -> str:
    return rf"IF({column} RLIKE r'^[0-9]{{1,18}}\z', CAST({column} AS BIGINT), NULL)"


def unsigned_number(column: str) -> Column:
    """Parse an unsigned integer, such as a size or duration, consisting only of 1 to 18 digits."""
    return F.expr(unsigned_number_sql(column))


def signed_number_sql(expr: str) -> str:
    """Build SQL that parses a 64-bit integer with an optional sign."""
    return rf"IF({expr} RLIKE r'^[+-]?[0-9]+\z', try_cast({expr} AS BIGINT), NULL)"


def modification_time(column: str = "lastmodifieddate") -> Column:
    """An ISO 8601 time with `Z` or an offset, such as `2025-07-01T08:30:00.000Z`, moved to UTC."""
    return F.expr(modification_time_sql(column))


def modification_time_sql(column: str = "lastmodifieddate") -> str:
    offset_adjusted_sql = f"timestampadd(MICROSECOND, unix_micros(try_cast({column} AS TIMESTAMP_LTZ)), {EPOCH_SQL})"
    utc_sql = f"IF(endswith({column}, 'Z'), try_cast({column} AS TIMESTAMP_NTZ), {offset_adjusted_sql})"
    return f"IF({column} RLIKE r'{_ISO_TIME_PATTERN}', {utc_sql}, NULL)"


def _timestamp_from_parts_sql(year: str, month_name: str, day: str, clock: str) -> str:
    """Build SQL that casts timestamp parts concatenated in ISO order, which is faster than using a format pattern."""
    month_literals = ", ".join(f"'-{month}-'" for month in range(1, len(_MONTHS) + 1))
    month_sql = f"elt(find_in_set({month_name}, '{','.join(_MONTHS)}') + 1, NULL, {month_literals})"
    return (
        f"try_cast(concat({year}, {month_sql}, {day}, ' ', {clock}) AS TIMESTAMP_NTZ)"
    )


def request_time(column: str = "requestdatetime") -> Column:
    """A log time such as `14/Aug/2025:09:30:00 +0000`, taken as written: the offset is ignored.

    This is the costliest step of a pass over the log. Nearly all times are padded like the example
    and are cut at fixed positions, at little over half the cost of looking for the separators.
    """
    return F.expr(request_time_sql(column))


def request_time_sql(column: str = "requestdatetime") -> str:
    padded_sql = _timestamp_from_parts_sql(
        year=f"substr({column}, 8, 4)",
        month_name=f"substr({column}, 4, 3)",
        day=f"substr({column}, 1, 2)",
        clock=f"substr({column}, 13, 8)",
    )
    unpadded_sql = _timestamp_from_parts_sql(
        year=f"right(substring_index({column}, ':', 1), 4)",
        month_name=f"initcap(right(substring_index({column}, '/', 2), 3))",
        day=f"substring_index({column}, '/', 1)",
        clock=f"substr(left({column}, length({column}) - 6), instr({column}, ':') + 1)",
    )
    return (
        f"CASE WHEN {column} RLIKE r'{_PADDED_REQUEST_TIME_PATTERN}' THEN {padded_sql}"
        f" WHEN {column} RLIKE r'{_REQUEST_TIME_PATTERN}' THEN {unpadded_sql} END"
    )


def is_in_preceding_months(day: date, column: str = "requestdatetime") -> Column:
    """Check, without parsing, whether a log timestamp falls in the lookback months before the month of `day`."""
    month_index = day.year * 12 + day.month - 1
    month_literals = [
        f"'{_MONTHS[month % 12]}/{month // 12}'"
        for month in range(month_index - _PREFILTER_LOOKBACK_MONTHS, month_index)
    ]
    return F.expr(f"substr({column}, 4, 8) IN ({', '.join(month_literals)})")


def delivery_time(column: str = "log_file") -> Column:
    """The time in a log file name such as `logs/2025-08-14-10-02-31-9F3A`, or null without one."""
    raw_timestamp = F.regexp_extract(column, _LOG_FILE_TIME_PATTERN, 1)
    iso_timestamp = F.concat(
        F.substring(raw_timestamp, 1, 10),
        F.lit(" "),
        F.translate(F.substring(raw_timestamp, 12, 8), "-", ":"),
    )
    return iso_timestamp.try_cast("timestamp_ntz")


def extract_query_parameter(uri: str, name: str) -> Column:
    """Extract the first value of a query parameter from a quoted request line, or null if absent or empty."""
    return F.nullif(F.regexp_extract(uri, f'[?&]{name}=([^& "]*)', 1), F.lit(""))


def percent_decoded(column: str) -> Column:
    """Decode `%XX` escapes as UTF-8, preserving `+`. Return null if the encoding is invalid."""
    plus_escaped = F.replace(column, F.lit("+"), F.lit("%2B"))
    return F.when(
        F.col(column).rlike(_URL_DECODABLE_PATTERN), F.try_url_decode(plus_escaped)
    )


def raise_if_unparsed(parsed: Column, column: str) -> Column:
    """Return the parsed value, failing the query if `column` is non-null but could not be parsed."""
    parse_error = F.raise_error(F.concat(F.lit(f"Invalid {column}: "), F.col(column)))
    return F.coalesce(parsed, F.when(F.col(column).isNotNull(), parse_error))


def prevent_inlining(expr: Column) -> Column:
    """Prevent predicate pushdown from inlining an expensive expression into downstream filters.

    Catalyst pushes a filter through a projection by substituting the expression at every reference.
    It cannot push a filter on a generator's output, so the expression is wrapped in a single-row explode.
    """
    return F.explode(F.array(expr))
