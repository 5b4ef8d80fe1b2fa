"""Spatial joins between providers and the postal areas of the map's base layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.functions.geo import METERS_PER_MILE, meters_to_miles
from tiermap.operators.polygons import with_containing_polygon
from tiermap.operators.proximity import join_landmarks
from tiermap.plans.directory.locations import filter_located
from tiermap.plans.directory.model import filter_categorized
from tiermap.sources.scratch import checkpoint

_AREA_BLOCKS = 32


def assign_postal_areas(locations: DataFrame, areas: DataFrame) -> DataFrame:
    """Assign each valid point to its containing area, and flag whether the location's own postal code matches."""
    points = filter_located(locations).select(
        "provider_id", "lat", "lon", "postal_code"
    )
    assigned = with_containing_polygon(
        points, areas, key="postal_code", name="area_code"
    )
    return assigned.withColumn(
        "code_matches", F.expr("left(postal_code, 5) = area_code")
    )


def _build_area_category_grid(areas: DataFrame, categories: DataFrame) -> DataFrame:
    """Cross join areas and categories using hash buckets, so neither side has to fit in one task."""
    bucketed_areas = areas.selectExpr(
        "postal_code", "population", f"pmod(hash(postal_code), {_AREA_BLOCKS}) AS block"
    )
    return bucketed_areas.join(
        categories.selectExpr(
            "category", f"explode(sequence(0, {_AREA_BLOCKS - 1})) AS block"
        ),
        "block",
    )


def coverage_gaps(
    providers: DataFrame,
    areas: DataFrame,
    coverage_radius_mi: float = 10.0,
    gold_radius_mi: float = 35.0,
) -> DataFrame:
    """Count the providers near each area's centre by category, with the distance to the nearest Gold provider.

    Rows with no providers in range are kept, since these are the coverage gaps being reported.
    """
    sites = checkpoint(
        filter_categorized(providers)
        .filter("lat IS NOT NULL")
        .groupBy("category", "lat", "lon")
        .agg(
            F.expr("count(*) AS providers"), F.expr("count_if(tier = 'Gold') AS golds")
        )
    )
    area_centers = areas.select("postal_code", "lat", "lon")
    keys = ["postal_code", "category"]

    def join_nearby_areas(points: DataFrame, radius_mi: float) -> DataFrame:
        pairs = join_landmarks(points, area_centers, radius_mi * METERS_PER_MILE)
        return pairs.select("landmark.postal_code", "point.*", "distance_m")

    totals = [F.sum(name).alias(name) for name in ("providers", "golds")]
    counts = join_nearby_areas(sites, coverage_radius_mi).groupBy(*keys).agg(*totals)
    nearest_mi = meters_to_miles(F.min("distance_m")).alias("nearest_gold_mi")
    nearest = (
        join_nearby_areas(sites.filter("golds > 0"), gold_radius_mi)
        .groupBy(*keys)
        .agg(nearest_mi)
    )
    return (
        _build_area_category_grid(areas, sites.select("category").distinct())
        .join(counts, keys, "left")
        .join(nearest, keys, "left")
        .selectExpr(
            *keys,
            "coalesce(providers, 0) AS provider_count",
            "coalesce(golds, 0) AS gold_count",
            "nearest_gold_mi",
            "if(population > 0, 10000 * coalesce(providers, 0) / population, NULL) AS per_10k_people",
        )
    )
