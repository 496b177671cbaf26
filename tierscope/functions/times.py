"""Timestamp and lookback window utilities.

All timestamps in the library are UTC values of type `timestamp_ntz`, and every `as_of` argument
is a `datetime` in UTC. Spark's `date_trunc`, `date_format` and `timestampdiff` convert such values
using the session time zone, so use these helpers instead.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_DAYS = (1, 7, 14, 21, 30, 60, 90)
MONTH_DAYS = 30
QUARTER_DAYS = 90
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# End of the reporting period, used as the default `as_of` for the named jobs.
REPORTING_TIME = datetime(2025, 10, 1)

EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_NOW_SQL = f"timestampadd(MICROSECOND, unix_micros(current_timestamp()), {EPOCH_SQL})"


def to_utc(timestamp: datetime | date) -> datetime:
    """Convert to a naive UTC datetime. Dates map to midnight, and naive inputs are assumed to be UTC."""
    if not isinstance(timestamp, datetime):
        return datetime.combine(timestamp, time.min)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def days_before(as_of: datetime | date, days: int) -> datetime:
    """Return the UTC datetime `days` 24-hour periods before `as_of`."""
    return to_utc(as_of) - timedelta(days=days)


def preceding_dates(as_of: datetime, days: int) -> list[date]:
    """Return the `days` calendar dates before the date of `as_of`, in ascending order."""
    return [days_before(as_of, offset).date() for offset in range(days, 0, -1)]


def timestamp_literal_sql(timestamp: datetime | date) -> str:
    """Format a timestamp as a SQL `TIMESTAMP_NTZ` literal."""
    return f"TIMESTAMP_NTZ '{to_utc(timestamp).isoformat(sep=' ')}'"


def timestamp_literal(timestamp: datetime | date) -> Column:
    """Return a `timestamp_ntz` literal column. `F.lit` would interpret the value in the system time zone."""
    return F.expr(timestamp_literal_sql(timestamp))


def in_lookback_window(column: str, as_of: datetime | None, days: int) -> Column:
    """Check whether a timestamp is within a lookback window of `days` days, with no upper bound.

    If `as_of` is None, the window is relative to the query execution time.
    """
    return F.expr(in_lookback_window_sql(column, as_of, days))


def in_lookback_window_sql(column: str, as_of: datetime | None, days: int) -> str:
    return f"{column} >= {_NOW_SQL if as_of is None else timestamp_literal_sql(as_of)} - INTERVAL '{days}' DAY"


def interval_days(days: int) -> Column:
    """Return an interval of `days` 24-hour periods."""
    return F.expr(f"INTERVAL '{days}' DAY")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, truncated towards zero."""
    return (end - start).cast("bigint")


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the number of complete 24-hour periods from `start` to a later `end`."""
    return F.call_function("div", end - start, interval_days(1))


def epoch_seconds(column: str) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return seconds_between(F.expr(EPOCH_SQL), F.col(column))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return F.timestamp_add("SECOND", seconds, F.expr(EPOCH_SQL))


def floor_to_multiple(seconds: Column, step: int) -> Column:
    """Round `seconds` down to a multiple of `step`."""
    return seconds - F.pmod(seconds, F.lit(step))


def hour_start_seconds(column: str) -> Column:
    """Truncate a timestamp to the hour and return it as epoch seconds."""
    return floor_to_multiple(epoch_seconds(column), HOUR_SECONDS)


def to_calendar_date(column: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return (F.col(column) if isinstance(column, str) else column).cast("date")


def truncate_to_day(column: Column | str) -> Column:
    """Truncate a date or timestamp to midnight, as a `timestamp_ntz`."""
    return to_calendar_date(column).cast("timestamp_ntz")


def truncate_to_week(column: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(to_calendar_date(column), "week")
