"""CSV and Parquet datasets partitioned by string columns."""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermap.schemas import PARTITION_KEYS, RATING_FILE, Schema, to_ddl, string_columns
from tiermap.sources.catalog import (
    live_landed_query,
    register_external_table,
    register_parquet_table,
    replace_views,
)
from tiermap.sources.csv_tables import (
    WRITE_OPTIONS,
    folder_name,
    partition_folder,
    scan_partitioned,
    scan_run,
)
from tiermap.sources.files import FileSystem, escape_glob
from tiermap.sources.lake import Lake

Partition = tuple[str | None, ...]


def files_view_name(table: str) -> str:
    """Return the name of the view that reads a table's current files at query time."""
    return f"{table}_files_v"


@dataclass(frozen=True)
class Dataset:
    """A CSV or Parquet dataset under `root`, with file schema `layout` and partition columns `keys`."""

    root: str
    layout: Schema
    file_format: str = "csv"
    keys: Sequence[str] = tuple(PARTITION_KEYS)

    def __post_init__(self) -> None:
        if self.file_format not in ("csv", "parquet"):
            raise ValueError(f"A dataset is csv or parquet, not {self.file_format!r}")

    @property
    def columns(self) -> Schema:
        """The full schema, including partition columns."""
        return {**self.layout, **string_columns(*self.keys)}

    @property
    def _forwarding_note(self) -> str:
        return f"{self.root.rstrip('/')}_moved.json"

    def current(self, spark: SparkSession) -> "Dataset":
        """Follow any redirect files and return the dataset at its current location."""
        fs = FileSystem(spark, self.root)
        if not fs.exists(self._forwarding_note):
            return self
        return replace(self, **json.loads(fs.read_text(self._forwarding_note))).current(
            spark
        )

    def forward_to(self, spark: SparkSession, target: "Dataset") -> None:
        """Point `current` at `target` by atomically writing a permanent redirect file next to the root directory."""
        fs = FileSystem(spark, self.root)
        redirect = {
            "root": FileSystem(spark, target.root).qualify(target.root),
            "file_format": target.file_format,
        }
        with fs.staging_folder(fs.qualify(self.root).rpartition("/")[0]) as staging:
            fs.write_text(f"{staging}/note", json.dumps(redirect))
            fs.move_new(f"{staging}/note", self._forwarding_note)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current files, returning an empty DataFrame if there are none."""
        FileSystem(spark, self.root).ensure_folder(self.root)
        if self.file_format == "csv":
            return scan_partitioned(spark, self.root, self.layout, self.keys)
        return spark.read.schema(to_ddl(self.columns)).parquet(escape_glob(self.root))

    def read_run(self, spark: SparkSession, source: str, run_date: str) -> DataFrame:
        """Read one source and run date without listing other partitions. Fails if the partition does not exist."""
        if self.file_format == "csv":
            return scan_run(spark, self.root, self.layout, run_date, source)
        reader = spark.read.schema(to_ddl(self.columns)).option("basePath", self.root)
        return reader.parquet(
            escape_glob(partition_folder(self.root, source, run_date))
        )

    def partition_sizes(self, df: DataFrame) -> dict[Partition, int]:
        """Count the rows of `df` per partition. The collected result is bounded by the number of dates and sources."""
        return {
            tuple(values): count
            for *values, count in df.groupBy(*self.keys).count().collect()
        }

    def replace_partitions(
        self, df: DataFrame, emptied: Collection[Partition] = ()
    ) -> None:
        """Overwrite the partitions present in `df` and truncate those listed in `emptied`."""
        # Rebalance to write one file per small partition and split large partitions across tasks.
        self._write(df.hint("rebalance", *self.keys), emptied)

    def replace_partition(self, df: DataFrame, partition: Partition) -> None:
        """Overwrite one partition, truncating it if `df` is empty. Runs an emptiness check but adds no shuffle."""
        partition_df = df.withColumns(dict(zip(self.keys, map(F.lit, partition))))
        self._write(partition_df, [partition] if df.isEmpty() else [])

    def _write(self, df: DataFrame, emptied: Collection[Partition]) -> None:
        options = WRITE_OPTIONS if self.file_format == "csv" else {}
        writer = df.select(*self.columns).write
        writer.save(
            self.root,
            self.file_format,
            "overwrite",
            [*self.keys],
            partitionOverwriteMode="dynamic",
            **options,
        )
        for partition in emptied:
            partition_dir = "/".join(
                [self.root, *map(folder_name, self.keys, partition)]
            )
            df.select(*self.layout).limit(0).write.save(
                partition_dir, self.file_format, "overwrite", **options
            )

    def register(self, spark: SparkSession, table: str) -> DataFrame:
        """Register the dataset as an external table. A CSV dataset must be partitioned by source and run date."""
        FileSystem(spark, self.root).ensure_folder(self.root)
        if self.file_format == "csv":
            return register_external_table(spark, table, self.root, self.layout)
        return register_parquet_table(spark, table, self.root, self.columns)

    def publish_files_view(self, spark: SparkSession, table: str) -> None:
        """Create or replace the view `files_view_name(table)`. The partition keys must be source and run date."""
        query = live_landed_query(
            spark, table, self.root.rstrip("/"), self.layout, self.file_format
        )
        replace_views(spark, {files_view_name(table): query})


def get_ratings_dataset(spark: SparkSession, lake: Lake) -> Dataset:
    """Return the lake's rating history: the bronze CSV dataset, or its replacement if it has been migrated."""
    return Dataset(lake.ratings, RATING_FILE).current(spark)
