"""Catalog of the Parquet input tables used by every named job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierscope.functions.prices import (
    DEFAULT_PRICING,
    PricingModel,
    valid_storage_class,
)
from tierscope.sources.files import HadoopFileSystem
from tierscope.sources.schemas import TABLE_SCHEMAS

# Maximum input size per micro-batch when a stream processes a backlog.
MAX_BATCH_BYTES = 256 * 2**30


class TableCatalog:
    """The tables under `data_dir`, each a file or directory named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self._data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self._spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def files(self, table: str) -> DataFrame:
        """Return each file's `path`, `length` and `modified` time (epoch microseconds) without opening it."""
        listing = self._spark.read.format("binaryFile").load(self.path(table))
        return listing.selectExpr(
            "path", "length", "unix_micros(modificationTime) AS modified"
        )

    def stream(self, table: str, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Read the table as a file stream that includes both existing and newly added files."""
        path = self.path(table)
        if HadoopFileSystem(self._spark, path).is_file(path):
            # The file source requires a directory or a glob, so match a single file with a glob.
            path = f"{self._data_dir}/{{{table}.parquet}}"
        reader = self._spark.readStream.schema(TABLE_SCHEMAS[table]).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        return reader.parquet(path)

    @property
    def inventory(self) -> DataFrame:
        return self.read("object_inventory")

    @property
    def log(self) -> DataFrame:
        return self.read("access_log")

    @property
    def tariff(self) -> PricingModel:
        """The default pricing model, with overrides from the `class_terms` table if it exists."""
        if not HadoopFileSystem(self._spark, self._data_dir).names(
            self.path("class_terms")
        ):
            return DEFAULT_PRICING
        terms = (
            self.read("class_terms")
            .filter(valid_storage_class().isNotNull())
            .dropDuplicates(["storageclass"])
        )
        return DEFAULT_PRICING.with_terms(row.asDict() for row in terms.collect())
