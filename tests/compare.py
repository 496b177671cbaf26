"""Helpers for comparing job output with reference SQL or expected rows."""

from __future__ import annotations

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tierscope.sources.schemas import TABLE_SCHEMAS
from tierscope.specifications import with_definitions

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BOOLEAN": "boolean",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query with the shared SQL definitions available and return its rows."""
    return connect(data_dir).execute(with_definitions(query)).fetchall()


def _order(row: tuple) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [(is_null, str(value)) for is_null, value in non_floats], [
        value for value in row if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual = sorted(map(tuple, actual), key=_order)
    expected = sorted(map(tuple, expected), key=_order)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> int:
    """Assert that `result` matches the query's schema, column order and rows. Return the row count."""
    cursor = connect(data_dir).execute(query)
    assert result.dtypes == [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype)))
        for name, dtype, *_ in cursor.description
    ]
    expected = cursor.fetchall()
    assert_same_rows(result, expected)
    return len(expected)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()
