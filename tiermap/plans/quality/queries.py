"""Data quality queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tiermap.plans.directory import locations
from tiermap.plans.inputs import archived_records, current_locations
from tiermap.plans.quality import archives, profiles
from tiermap.sources.lake import Lake
from tiermap.sources.tables import read_table, store


def scan_provider_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived provider files, resolving columns by header name."""
    return archives.provider_rows(archived_records(spark, data_dir, "providers"))


def scan_rating_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False
) -> DataFrame:
    """Read the archived ratings files into one typed DataFrame and quarantine malformed records."""
    return archives.rating_rows(
        archived_records(spark, data_dir, "ratings"), Lake.at(spark, output), strict
    )


def malformed_rating_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived rating records that fail to parse, with their source file and failure reason."""
    return archives.malformed_ratings(archived_records(spark, data_dir, "ratings"))


def scan_location_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived location files into one typed DataFrame."""
    return archives.location_rows(archived_records(spark, data_dir, "locations"))


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from the values in each archive directory."""
    return archives.infer_schemas(archived_records(spark, data_dir))


def coordinate_violations(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine and return location rows without usable coordinates, across all runs."""
    violations = locations.coordinate_violations(
        read_table(spark, data_dir, "location_snapshots")
    )
    quarantined = store(
        violations, Lake.at(spark, output).quarantine("location_history")
    )
    return quarantined.select(
        "run_date", "provider_id", "place_id", "lat", "lon", "reason"
    )


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provider IDs present in one of the directory, ratings and locations tables but missing from another."""
    snapshots = read_table(spark, data_dir, "provider_snapshots")
    history = read_table(spark, data_dir, "rating_history")
    return profiles.orphan_records(
        snapshots, history, current_locations(spark, data_dir)
    )


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every landed ratings partition."""
    return profiles.partition_health(read_table(spark, data_dir, "rating_history"))
