"""Directory model queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermap.operators.runs import current_run_date, filter_by_run_date, run_dates
from tiermap.plans.directory import (
    as_of,
    gate,
    incremental,
    locations,
    model,
    recency,
    versions,
)
from tiermap.plans.inputs import current_locations, current_providers, map_inputs
from tiermap.sources.scratch import create_scratch_folder
from tiermap.sources.tables import read_table


def project_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the published columns of every current listing."""
    return model.project_providers(current_providers(spark, data_dir))


def typed_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the locations of all runs to a fixed schema. Unparseable coordinates become null."""
    return locations.typed_locations(read_table(spark, data_dir, "location_snapshots"))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's latest rating from the full history."""
    return recency.latest_ratings(read_table(spark, data_dir, "rating_history"))


def rank_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each provider's ratings from latest to oldest."""
    return recency.rank_by_recency(read_table(spark, data_dir, "rating_history"))


def provider_geo(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Compute the distance from the city centre for every current location with valid coordinates.

    Excluded rows are reported; with `strict`, invalid coordinates fail the query.
    """
    current = current_locations(spark, data_dir)
    locations.report_violations(locations.coordinate_violations(current), strict)
    return locations.provider_geo(current)


def tiered_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current providers with their latest rating and tier."""
    return model.tiered_directory(
        current_providers(spark, data_dir),
        read_table(spark, data_dir, "rating_history"),
    )


def provider_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the published map: providers with rating, tier, coordinates, distance and the 35-mile flag."""
    return model.provider_map(*map_inputs(spark, data_dir))


def deduplicated_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the map to one row per provider, with each provider's original row count."""
    return model.deduplicated_map(*map_inputs(spark, data_dir))


def publish_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map's row count and missing-data counts. Fail if the map is empty."""
    return gate.publish_gate(provider_map(spark, data_dir))


def provider_map_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the point-in-time map for each snapshot date."""
    table_names = ("provider_snapshots", "rating_history", "location_snapshots")
    return as_of.provider_map_as_of(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def map_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the providers that changed tier, gained or lost coordinates, or crossed the radius per snapshot date."""
    dates = run_dates(read_table(spark, data_dir, "provider_snapshots"))
    return as_of.map_changes(provider_map_as_of(spark, data_dir), dates)


def provider_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the providers added, removed or changed in each run."""
    return versions.provider_changes(read_table(spark, data_dir, "provider_snapshots"))


def provider_versions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table of listings from the earlier snapshots, then merge in the latest snapshot."""
    snapshots = read_table(spark, data_dir, "provider_snapshots")
    latest_date = current_run_date(snapshots)
    table = versions.version_table(
        spark, output or create_scratch_folder(spark, "provider-versions")
    )
    table.replace(
        versions.provider_versions(snapshots.filter(F.col("run_date") < latest_date))
    )
    versions.merge_snapshot(
        table, filter_by_run_date(snapshots, latest_date), latest_date
    )
    return table.read()


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a table of latest ratings from the earlier runs, then upsert the latest run.

    The latest run is merged twice to simulate a retry of a job that has already finished.
    """
    history = read_table(spark, data_dir, "rating_history")
    latest_date = current_run_date(history)
    table = incremental.latest_ratings_table(
        spark, output or create_scratch_folder(spark, "latest-ratings")
    )
    for batch in (
        history.filter(F.col("run_date") < latest_date),
        filter_by_run_date(history, latest_date),
        filter_by_run_date(history, latest_date),
    ):
        incremental.merge_ratings(table, batch)
    return table.read()


def upsert_known_locations(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a table of each provider's last valid coordinates from the earlier runs, then upsert the latest run."""
    snapshots = read_table(spark, data_dir, "location_snapshots")
    latest_date = current_run_date(snapshots)
    table = incremental.known_locations_table(
        spark, output or create_scratch_folder(spark, "known-locations")
    )
    for batch in (
        snapshots.filter(F.col("run_date") < latest_date),
        filter_by_run_date(snapshots, latest_date),
    ):
        incremental.merge_locations(table, batch)
    return incremental.known_locations(table, latest_date)
