"""A versioned Parquet table with one row per key that remains readable during updates."""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermap.operators.ranking import first_per_key
from tiermap.schemas import Schema, to_ddl
from tiermap.sources.files import FileSystem, escape_glob
from tiermap.sources.tables import empty_table

_BUCKETS = 4096


class KeyedTable:
    """A merge-on-read table. Each update writes a new `version=<n>` directory, committed by a marker file.

    A version is either a full snapshot or a delta of upserted rows. Readers merge the latest
    snapshot with subsequent deltas, so partial writes are never visible and small updates do not
    rewrite a large table. Only one writer at a time is supported. Old versions are never
    deleted: `superseded_folders` lists the directories that a retention job can remove.

    If `bucket_by` is set, files are sorted by a hash bucket of that column, which must be immutable for each key.
    Parquet statistics then let `read_buckets_of` skip the row groups and pages of other buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        max_upserts: int = 16,
        bucket_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._layout = schema
        self._keys = list(keys)
        self._max_upserts = max_upserts
        self._bucket_by = bucket_by
        self._fs = FileSystem(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        """Read the current rows, returning an empty DataFrame if no version has been committed."""
        return self._read(F.lit(True))

    def read_buckets_of(self, df: DataFrame) -> DataFrame:
        """Read the buckets that `df` hashes to. Returns a superset of the rows matching its `bucket_by` values."""
        bucket_ids = [
            bucket for (bucket,) in df.select(self._bucket()).distinct().collect()
        ]
        if len(bucket_ids) > _BUCKETS // 2:
            return self.read()
        return self._read(
            F.expr(f"_bucket IN ({', '.join(map(str, bucket_ids)) or 'NULL'})")
        )

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self._bucket_by), F.lit(_BUCKETS))

    def _read(self, predicate: Column) -> DataFrame:
        live_versions = self._live_versions()
        if not live_versions:
            return empty_table(self._spark, self._layout)
        snapshot_df, *delta_dfs = (
            self._scan(version).filter(predicate).drop("_bucket")
            for version in live_versions
        )
        upserts = [
            df.withColumn("_version", F.lit(version))
            for version, df in enumerate(delta_dfs)
        ]
        if not upserts:
            return snapshot_df
        latest_df = first_per_key(
            reduce(DataFrame.union, upserts), self._keys, [F.desc("_version")]
        ).drop("_version")
        join_condition = F.expr(
            " AND ".join(f"older.{key} <=> newer.{key}" for key in self._keys)
        )
        return (
            snapshot_df.alias("older")
            .join(latest_df.alias("newer"), join_condition, "left_anti")
            .union(latest_df)
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Write `df` as a new full snapshot and return it. `df` may be derived from `read()`."""
        return self._write(df, "whole")

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert `df`, which must have one row per key, and return the rows as written.

        The operation is idempotent. Deltas are compacted into a full snapshot every `max_upserts` upserts.
        """
        live_versions = self._live_versions()
        if not live_versions:
            return self.replace(df)
        if len(live_versions) > self._max_upserts:
            self.replace(self.read())
        return self._write(df, "upsert")

    def superseded_folders(self) -> list[str]:
        """List the version directories that new readers no longer need, oldest first."""
        oldest_live = min(self._live_versions(), default=0)
        return [
            self._folder(version)
            for version in sorted(self._started_versions())
            if version < oldest_live
        ]

    def _folder(self, version: int) -> str:
        return f"{self._path}/version={version:010d}"

    def _marker(self, version: int, commit_type: str) -> str:
        return f"{self._folder(version)}/_done-{commit_type}"

    def _scan(self, version: int) -> DataFrame:
        schema = {**self._layout, "_bucket": "int"}
        return self._spark.read.schema(to_ddl(schema)).parquet(
            escape_glob(self._folder(version))
        )

    def _started_versions(self) -> Iterator[int]:
        """Return all versions that have a directory, including uncommitted ones, newest first."""
        version_dirs = self._fs.glob(
            f"{escape_glob(self._path)}/version=*", reverse=True
        )
        return (int(version_dir.rpartition("=")[2]) for version_dir in version_dirs)

    def _live_versions(self) -> list[int]:
        """List the latest committed snapshot and subsequent deltas, oldest first, without opening older versions."""
        delta_versions = []
        for version in self._started_versions():
            if self._fs.exists(self._marker(version, "whole")):
                return [version, *delta_versions]
            if self._fs.exists(self._marker(version, "upsert")):
                delta_versions.insert(0, version)
        return delta_versions

    def _write(self, df: DataFrame, commit_type: str) -> DataFrame:
        version = max(self._live_versions(), default=0) + 1
        df = df.select(*self._layout)
        if self._bucket_by:
            bucketed_df = df.withColumn("_bucket", self._bucket()).hint(
                "rebalance", "_bucket"
            )
            df = bucketed_df.sortWithinPartitions("_bucket")
        df.write.mode("overwrite").parquet(self._folder(version))
        self._fs.write_text(self._marker(version, commit_type))
        return self._scan(version).drop("_bucket")
