"""Duplicate detection queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tiermap.plans.identity import duplicates, resolution
from tiermap.plans.inputs import current_providers
from tiermap.sources.tables import read_table


def normalize_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the current providers' phones and websites."""
    return duplicates.normalize_contacts(current_providers(spark, data_dir))


def duplicate_provider_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings connected by shared phones or websites, which are likely duplicates or branches."""
    return duplicates.duplicate_groups(current_providers(spark, data_dir))


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate provider names across the whole directory."""
    return duplicates.similar_name_pairs(current_providers(spark, data_dir))


def resolve_provider_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every current provider id to the master record of its business."""
    history = read_table(spark, data_dir, "rating_history")
    locations = read_table(spark, data_dir, "location_snapshots")
    return resolution.resolve_identities(
        current_providers(spark, data_dir), history, locations
    )
