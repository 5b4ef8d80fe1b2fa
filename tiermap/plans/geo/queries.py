"""Geospatial queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tiermap.plans.directory.locations import provider_geo
from tiermap.plans.directory.queries import deduplicated_map
from tiermap.plans.geo import markets, moves, neighbours, postal, repairs
from tiermap.plans.inputs import current_locations
from tiermap.sources.lake import Lake
from tiermap.sources.scratch import checkpoint
from tiermap.sources.tables import read_table


def market_directories(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export and return a local directory for each market centre."""
    centers = read_table(spark, data_dir, "market_centers")
    directories = checkpoint(
        markets.market_directories(deduplicated_map(spark, data_dir), centers)
    )
    markets.export_market_directories(directories, Lake.at(spark, output))
    return directories


def search_center_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the market centres to provider locations and report the coverage of each search radius."""
    geo = provider_geo(current_locations(spark, data_dir))
    return markets.place_search_centers(
        geo, read_table(spark, data_dir, "market_centers")
    )


def nearby_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each provider's competitors within half a mile, and how many of them are rated higher."""
    return neighbours.nearby_competitors(deduplicated_map(spark, data_dir))


def nearest_gold_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest Gold alternatives to each Silver or Bronze provider."""
    return neighbours.nearest_gold_providers(deduplicated_map(spark, data_dir))


def provider_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters of providers, such as medical campuses."""
    return neighbours.provider_hotspots(deduplicated_map(spark, data_dir))


def postal_area_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each current location to its containing postal area and check it against the stated postal code."""
    return postal.assign_postal_areas(
        current_locations(spark, data_dir), read_table(spark, data_dir, "postal_areas")
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report provider coverage for each postal area and category."""
    return postal.coverage_gaps(
        deduplicated_map(spark, data_dir), read_table(spark, data_dir, "postal_areas")
    )


def provider_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the providers that moved between runs, and whether they crossed the 35-mile limit."""
    return moves.provider_moves(read_table(spark, data_dir, "location_snapshots"))


def repair_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair missing or invalid coordinates in the current locations and report the method used."""
    all_runs, areas = (
        read_table(spark, data_dir, name)
        for name in ("location_snapshots", "postal_areas")
    )
    return repairs.repair_locations(current_locations(spark, data_dir), all_runs, areas)
