"""Arithmetic helpers that keep null handling consistent across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide `numerator` by `denominator`, returning null on division by zero."""
    return F.try_divide(numerator, denominator)


def ceil_percent(count: Column, percent: Column | int) -> Column:
    """Compute `ceil(count * percent / 100)` using integer arithmetic."""
    return F.call_function("div", count * percent + 99, F.lit(100))
