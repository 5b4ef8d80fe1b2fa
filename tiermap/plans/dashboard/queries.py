"""Queries that build the dashboard tables from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tiermap.plans.dashboard import selections, standings, summaries
from tiermap.plans.directory.queries import (
    deduplicated_map,
    provider_map,
    tiered_directory,
)


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics for every combination of the category, tier and radius filters."""
    return summaries.dashboard_totals(provider_map(spark, data_dir))


def distance_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count providers by tier and distance ring to show the effect of changing the radius."""
    return summaries.distance_rings(deduplicated_map(spark, data_dir))


def map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count providers per map tile at each zoom level."""
    return summaries.map_tiles(deduplicated_map(spark, data_dir))


def tier_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tier counts under alternative Gold thresholds."""
    return summaries.tier_threshold_sweep(tiered_directory(spark, data_dir))


def top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten providers per category within 35 miles of the city centre."""
    return selections.top_providers(deduplicated_map(spark, data_dir))


def category_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers within each category by rating, weighted by review count."""
    return standings.category_standings(tiered_directory(spark, data_dir))


def gold_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additional stars and reviews each non-Gold provider needs to reach Gold."""
    return selections.gold_shortfalls(tiered_directory(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of providers, stratified by category and tier."""
    return selections.audit_sample(tiered_directory(spark, data_dir))
