"""Load raw files into Parquet tables, so that the text is parsed once rather than by every job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from tierscope.sources.access_logs import parse_log_lines
from tierscope.sources.files import HadoopFileSystem
from tierscope.sources.inventory_csv import CsvDialect, read_inventory
from tierscope.sources.tables import TableCatalog
from tierscope.sources.text_files import stream_lines


def load_delivery(
    spark: SparkSession,
    csv_dir: str,
    data_dir: str,
    day: date,
    *,
    header: bool = True,
    dialect: CsvDialect = CsvDialect(),
) -> None:
    """Load the inventory files under `csv_dir` into `object_inventory` as the delivery for `day`.

    Each delivery is a partition, so jobs that need only the latest can prune the rest. Raises
    `FileExistsError` if the partition already has files; an empty directory left by a failed load is allowed.
    """
    partition_path = (
        f"{TableCatalog(spark, data_dir).path('object_inventory')}/delivery_date={day}"
    )
    if HadoopFileSystem(spark, partition_path).names(partition_path):
        raise FileExistsError(f"The delivery of {day} is already in {partition_path}")
    read_inventory(spark, csv_dir, header=header, dialect=dialect).write.parquet(
        partition_path, mode="append"
    )


def load_new_logs(spark: SparkSession, log_dir: str, data_dir: str) -> None:
    """Incrementally load new log files under `log_dir` into `access_log`, each exactly once."""
    table_path = TableCatalog(spark, data_dir).path("access_log")
    log = parse_log_lines(
        stream_lines(spark, log_dir), keep=["file_name"]
    ).withColumnRenamed("file_name", "log_file")
    writer = log.writeStream.format("parquet").option(
        "checkpointLocation", f"{table_path}.checkpoint"
    )
    writer.trigger(availableNow=True).start(table_path).awaitTermination()
