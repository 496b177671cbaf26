"""Builders for small test tables. All names, addresses and IDs are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tierscope.sources.schemas import LOG_COLUMNS, TABLE_SCHEMAS

NOW = datetime(2025, 10, 1)
LAST_DELIVERY_DATE = date(2025, 9, 28)
GIB = 2**30

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
}


def ago(days: float = 0, **kwargs: float) -> datetime:
    return NOW - timedelta(days=days, **kwargs)


def listed(
    key: str | None,
    size: int | str | None = 1,
    modified: datetime | str | None = ago(400),
    **fields,
) -> dict:
    """Build an inventory row, by default a current object version in the latest delivery. Strings are used as is."""
    return {
        "bucket": "main",
        "key": key,
        "versionid": "v1",
        "islatest": "true",
        "isdeletemarker": "false",
        "size": None if size is None else str(size),
        "lastmodifieddate": (
            f"{modified.isoformat()}Z" if isinstance(modified, datetime) else modified
        ),
        "storageclass": "STANDARD",
        "delivery_date": LAST_DELIVERY_DATE,
    } | fields


def make_log_row(
    key: str | None,
    request_time: datetime | str | None = ago(1),
    operation: str = "REST.GET.OBJECT",
    **fields,
) -> dict:
    """Build an access log row, by default a successful GET request. Strings are used as is."""
    return {
        **dict.fromkeys(LOG_COLUMNS, "-"),
        "bucket_name": "main",
        "requestdatetime": (
            f"{request_time:%d/%b/%Y:%H:%M:%S} +0000"
            if isinstance(request_time, datetime)
            else request_time
        ),
        "remoteip": "10.0.0.1",
        "requester": "reader",
        "operation": operation,
        "key": key,
        "httpstatus": "200",
        "bytessent": None,
        "objectsize": None,
        "tlsversion": "TLSv1.3",
        "log_file": "2025-10-01-00-00-00-A",
    } | fields


def log_line(row: dict) -> str:
    """Format an access log row as a raw log line."""
    fields = row | {"requestdatetime": f"[{row['requestdatetime']}]"}
    return " ".join(
        "-" if fields[name] is None else str(fields[name]) for name in LOG_COLUMNS
    )


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = [column.split() for column in TABLE_SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_inventory_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, "object_inventory", list(rows))


def make_access_log_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, "access_log", list(rows))


def append_parquet_file(
    data_dir: Path | str, table_name: str, rows: list[dict]
) -> None:
    """Atomically add a Parquet file to a table under `data_dir`, so streaming readers never see a partial file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(_to_arrow_table(table_name, rows), table_dir / f"_{filename}")
    (table_dir / f"_{filename}").rename(table_dir / filename)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
