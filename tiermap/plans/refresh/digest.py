"""Incremental cache of latest ratings that avoids a full history scan on each daily run.

The *digest* caches each provider's latest rating across all runs up to a watermark date. Its marker
file records a fingerprint of the source files. While those files are unchanged, a run reads only the
digest and newer partitions. A backfill or late-arriving file changes the fingerprint and invalidates
the digest, so the next run rebuilds it from the history and never reads stale data.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermap.plans.directory.recency import LATEST_RATING, latest_ratings
from tiermap.schemas import to_ddl
from tiermap.sources.datasets import Dataset, get_ratings_dataset
from tiermap.sources.files import FileSystem, escape_glob
from tiermap.sources.lake import Lake
from tiermap.sources.tables import store

# Writes alternate between two slots, so an interrupted run leaves the previous digest intact.
_SLOTS = ("a", "b")


def _labels(spark: SparkSession, dataset: Dataset) -> dict[str, str]:
    """Map each landed run date to a marker file name that fingerprints all files up to and including that run."""
    files = spark.read.load(
        escape_glob(dataset.root),
        "binaryFile",
        pathGlobFilter=f"*.{dataset.file_format}",
    )
    run_fingerprints = files.groupBy(
        F.regexp_extract("path", ".*/run_date=([^/]+)/", 1)
    ).agg(F.expr("bit_xor(xxhash64(path, length, modificationTime))"))
    markers, cumulative_hash = {}, hashlib.sha256()
    for run_date, fingerprint in sorted(run_fingerprints.collect()):
        cumulative_hash.update(f"{run_date}:{fingerprint};".encode())
        markers[run_date] = f"_covers-{run_date}-{cumulative_hash.hexdigest()[:32]}"
    return markers


def condensed_history(spark: SparkSession, lake: Lake, run_date: str) -> DataFrame:
    """Return a reduced history that yields the same latest ratings as the full landed history.

    The digest is updated through the last run before `run_date`. That date itself is excluded
    because it is the most likely to be rerun.
    """
    fs = FileSystem(spark, lake.root)
    dataset = get_ratings_dataset(spark, lake)
    slot_dirs = [f"{lake.warehouse('silver')}/ratings_digest/{slot}" for slot in _SLOTS]
    markers = {
        date: marker
        for date, marker in _labels(spark, dataset).items()
        if date < run_date
    }
    # List the files after fingerprinting, so a file that lands in between invalidates the marker.
    history = dataset.read(spark)
    if not markers:
        return history
    dir_by_marker = {
        marker_path.rpartition("/")[2]: slot_dir
        for slot_dir in slot_dirs
        for marker_path in fs.glob(f"{escape_glob(slot_dir)}/_covers-*")
    }

    def read_with_digest(watermark: str | None) -> DataFrame:
        if watermark is None:
            return history
        digest = spark.read.schema(to_ddl(LATEST_RATING)).parquet(
            escape_glob(dir_by_marker[markers[watermark]])
        )
        newer_ratings = history.filter(F.col("run_date") > watermark).select(
            *LATEST_RATING, "run_date"
        )
        return digest.withColumn("run_date", F.lit(watermark)).union(newer_ratings)

    target_date = max(markers)
    cached_date = max(
        (date for date, marker in markers.items() if marker in dir_by_marker),
        default=None,
    )
    if cached_date != target_date:
        target_dir = next(
            slot_dir
            for slot_dir in slot_dirs
            if slot_dir != dir_by_marker.get(markers.get(cached_date))
        )
        store(
            latest_ratings(
                read_with_digest(cached_date).filter(F.col("run_date") <= target_date)
            ),
            target_dir,
        )
        fs.write_text(f"{target_dir}/{markers[target_date]}")
        dir_by_marker[markers[target_date]] = target_dir
    return read_with_digest(target_date)
