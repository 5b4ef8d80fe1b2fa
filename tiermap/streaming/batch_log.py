"""An append-only table with idempotent micro-batch writes."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermap.schemas import Schema, to_ddl
from tiermap.sources.files import FileSystem, escape_glob
from tiermap.sources.tables import empty_table


@dataclass(frozen=True)
class LogRange:
    """A log filter: a set of day partitions and an inclusive `low` to `high` range on the bigint `column`."""

    days: frozenset
    column: str
    low: int
    high: int


class BatchLog:
    """A Parquet table partitioned by the `day` column and batch ID, so a retried batch overwrites its own output."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema, day: str):
        self._spark = spark
        self._path = path
        self._layout = {**schema, "batch_id": "bigint"}
        self._day = day
        self._fs = FileSystem(spark, path)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, overwriting any rows that a previous attempt wrote for the same batch ID and days."""
        batch_df = df.withColumn("batch_id", F.lit(batch_id)).select(*self._layout)
        # Rebalance so a low-volume day gets one file instead of one per task, and a high-volume day is split up.
        writer = batch_df.hint("rebalance", self._day).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            self._day, "batch_id"
        ).parquet(self._path)

    def read(self, days: Collection[object] | None = None) -> DataFrame:
        """Read the log, including `batch_id`. If `days` is given, list and read only those partitions."""
        paths = (
            [self._path]
            if days is None
            else [f"{self._path}/{self._day}={day}" for day in days]
        )
        existing_paths = [escape_glob(path) for path in paths if self._fs.exists(path)]
        if not existing_paths:
            return empty_table(self._spark, self._layout)
        reader = self._spark.read.schema(to_ddl(self._layout)).option(
            "basePath", self._path
        )
        return reader.parquet(*existing_paths).select(*self._layout)

    def extent_of(self, df: DataFrame, column: str) -> LogRange:
        """Return the day partitions present in `df` and the minimum and maximum of `column`."""
        daily_bounds = (
            df.groupBy(self._day)
            .agg(F.min(column).alias("low"), F.max(column).alias("high"))
            .collect()
        )
        low = min((row.low for row in daily_bounds), default=0)
        high = max((row.high for row in daily_bounds), default=0)
        return LogRange(
            frozenset(row[self._day] for row in daily_bounds), column, low, high
        )

    def read_extent(self, log_range: LogRange) -> DataFrame:
        """Read the rows within a log range.

        If the range column increases over time, Parquet statistics let Spark skip the day's earlier
        batches, so the last batch of a day reads no more rows than the first.
        """
        return self.read(log_range.days).filter(
            F.col(log_range.column).between(log_range.low, log_range.high)
        )
