"""Proximity searches and clustering of providers. The input is the deduplicated map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.functions.geo import METERS_PER_MILE, chord_length, meters_to_miles
from tiermap.operators.cells import CellPairs, RefinementLimits, to_sites
from tiermap.operators.dbscan import dbscan
from tiermap.operators.joins import join_skewed
from tiermap.operators.proximity import nearest_candidates
from tiermap.operators.ranking import top_per_key
from tiermap.plans.directory.model import filter_categorized
from tiermap.sources.scratch import checkpoint

_POINT_KEYS = ["layer", "lat", "lon"]
_MILE_DECIMALS = 6


def _located_by_category(providers: DataFrame) -> DataFrame:
    located = filter_categorized(providers).filter("lat IS NOT NULL")
    return checkpoint(
        located.selectExpr(
            "provider_id", "category AS layer", "lat", "lon", "rating", "tier"
        )
    )


def nearby_competitors(
    providers: DataFrame,
    radius_mi: float = 0.5,
    effort: RefinementLimits = RefinementLimits(),
) -> DataFrame:
    """Count each provider's same-category competitors within the radius: total, Gold and higher-rated."""
    located = _located_by_category(providers).withColumn(
        "peers", F.struct(*_POINT_KEYS, "rating")
    )
    counts = located.groupBy("peers").agg(
        F.expr("count(*) AS providers"), F.expr("count_if(tier = 'Gold') AS golds")
    )
    sites = to_sites(counts.select("*", "peers.*"))
    neighbour_counts = (
        CellPairs(sites, sites, chord_length(radius_mi * METERS_PER_MILE), effort)
        .neighbours(sites, sites, by=["rating"], sums=["providers", "golds"])
        .groupBy("site")
        .agg(
            F.expr("sum(near_providers) AS in_reach"),
            F.expr("sum(near_golds) AS gold_in_reach"),
            F.expr(
                "sum(if(near_rating > rating, near_providers, 0)) AS better_rated_count"
            ),
        )
    )
    return join_skewed(
        located, sites.select("site", "peers").join(neighbour_counts, "site"), ["peers"]
    ).selectExpr(
        "provider_id",
        "layer AS category",
        "in_reach - 1 AS rival_count",
        "gold_in_reach - int(tier = 'Gold') AS gold_rival_count",
        "better_rated_count",
    )


def nearest_gold_providers(
    providers: DataFrame,
    k: int = 3,
    radius_mi: float = 35.0,
    effort: RefinementLimits = RefinementLimits(),
) -> DataFrame:
    """For each non-Gold provider, find the `k` nearest Gold providers of the same category within the radius.

    Distances are rounded to six decimals before ranking, and ties are broken by the smaller id.
    """
    located = _located_by_category(providers)
    non_gold_providers = located.filter("tier != 'Gold'").select(
        "provider_id", *_POINT_KEYS
    )
    # Among co-located Gold providers, only the first `k` by id can appear in the result.
    gold_providers = top_per_key(
        located.filter("tier = 'Gold'"), _POINT_KEYS, ["provider_id"], k, "place_no"
    )
    candidates = nearest_candidates(
        to_sites(non_gold_providers.select(*_POINT_KEYS).distinct()),
        to_sites(gold_providers.select("provider_id", *_POINT_KEYS)),
        k,
        radius_m=radius_mi * METERS_PER_MILE,
        tolerance_m=2 * 10**-_MILE_DECIMALS * METERS_PER_MILE,
        effort=effort,
    ).select(
        *(f"asker.{name}" for name in _POINT_KEYS),
        F.col("target.provider_id").alias("gold_provider_id"),
        F.round(meters_to_miles(F.col("distance_m")), _MILE_DECIMALS).alias(
            "distance_mi"
        ),
    )
    in_radius = candidates.filter(F.col("distance_mi") <= radius_mi)
    nearest = top_per_key(
        in_radius, _POINT_KEYS, ["distance_mi", "gold_provider_id"], k, "rank_no"
    )
    return join_skewed(non_gold_providers, nearest, _POINT_KEYS).select(
        "provider_id", "rank_no", "gold_provider_id", "distance_mi"
    )


def provider_hotspots(
    providers: DataFrame,
    radius_mi: float = 0.1,
    min_neighbours: int = 5,
    effort: RefinementLimits = RefinementLimits(),
) -> DataFrame:
    """Label each located provider as 'core', 'border' or 'noise' using DBSCAN, with its hotspot's id and size."""
    located = providers.filter("lat IS NOT NULL")
    clustered = dbscan(
        located, "provider_id", radius_mi * METERS_PER_MILE, min_neighbours, effort
    )
    return clustered.toDF("provider_id", "point_kind", "hotspot_id", "hotspot_size")
