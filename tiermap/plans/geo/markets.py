"""Build per-market directories and optimize the placement of search centres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.config import DEFAULT_RULES, Rules
from tiermap.functions.geo import METERS_PER_MILE, meters_to_miles
from tiermap.operators.kmeans import spherical_kmeans
from tiermap.operators.proximity import join_landmarks
from tiermap.sources.csv_tables import write_csv
from tiermap.sources.lake import Lake


def market_directories(providers: DataFrame, centers: DataFrame) -> DataFrame:
    """Assign each provider to every market whose radius covers it, and flag the nearest as its primary market."""
    markets = centers.select("center_id", "radius_mi", "lat", "lon")
    listing_columns = ["provider_id", "display_name", "category", "tier"]
    located = providers.filter("lat IS NOT NULL").select(*listing_columns, "lat", "lon")
    is_primary = "row_number() OVER (PARTITION BY provider_id ORDER BY distance_mi, center_id) = 1"
    return (
        join_landmarks(located, markets, F.col("radius_mi") * METERS_PER_MILE)
        .withColumn("distance_mi", meters_to_miles(F.col("distance_m")))
        .filter("distance_mi <= landmark.radius_mi")
        .select(
            "landmark.center_id",
            *(f"point.{name}" for name in listing_columns),
            "distance_mi",
        )
        .withColumn("is_primary", F.expr(is_primary))
    )


def export_market_directories(directories: DataFrame, lake: Lake) -> None:
    """Overwrite the CSV export, partitioned by centre. Large markets are split across multiple write tasks."""
    rebalanced = directories.hint("rebalance", "center_id")
    write_csv(
        rebalanced, lake.market_export, directories.columns, partition_by=["center_id"]
    )


def place_search_centers(
    geo: DataFrame,
    centers: DataFrame,
    iterations: int = 10,
    max_distance_mi: float = 300.0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fit the centres to provider locations with k-means, and count the providers within each search radius.

    Points more than `max_distance_mi` from the home market are excluded as bad matches that would skew the centroids.
    """
    return spherical_kmeans(
        geo.filter(F.col("distance_mi") <= max_distance_mi),
        centers,
        iterations,
        rules.search_radius_m,
    )
