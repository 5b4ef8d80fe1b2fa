"""The directory serving model: listings enriched with rating, tier and location.

Provider ids are not guaranteed to be unique. Duplicate listings and locations are preserved and
cause join fan-out. Listings with a null id are preserved but never match in a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermap.config import DEFAULT_RULES, Rules
from tiermap.functions.geo import within_radius
from tiermap.functions.text import normalize_category
from tiermap.functions.tiers import tier
from tiermap.operators.joins import detect_hot_join_keys, left_join_many, left_join_one
from tiermap.operators.runs import newest_run, filter_by_run_date
from tiermap.plans.directory.locations import (
    filter_located,
    provider_geo,
    with_distance,
)
from tiermap.plans.directory.recency import latest_ratings
from tiermap.schemas import LISTING, PROVIDER_MAP


def get_provider_snapshot(
    snapshots_df: DataFrame, run_date: str | None = None
) -> DataFrame:
    """Return the provider snapshot for `run_date`, defaulting to the latest run."""
    return (
        newest_run(snapshots_df)
        if run_date is None
        else filter_by_run_date(snapshots_df, run_date)
    )


def project_providers(providers: DataFrame) -> DataFrame:
    """Select the five published listing columns."""
    return providers.select(*LISTING)


def filter_categorized(providers: DataFrame) -> DataFrame:
    """Trim and lowercase `category`, dropping providers where it is null or empty."""
    return providers.withColumn(
        "category", normalize_category(F.col("category"))
    ).filter("category != ''")


def with_tier(rated_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a `tier` column derived from `rating` and `reviews_count`."""
    tier_col = tier(
        F.col("rating"),
        F.col("reviews_count"),
        rules.gold_rating,
        rules.gold_reviews,
        rules.silver_rating,
    )
    return rated_df.withColumn("tier", tier_col)


def attach_ratings(
    providers: DataFrame, latest_ratings_df: DataFrame, is_hot: Column | None = None
) -> DataFrame:
    """Left join `rating` and `reviews_count` onto providers. See `detect_hot_join_keys` for `is_hot`."""
    ratings_df = latest_ratings_df.select("provider_id", "rating", "reviews_count")
    return left_join_one(providers, ratings_df, ["provider_id"], is_hot)


def attach_geo(
    providers: DataFrame, geo_df: DataFrame, is_hot: Column | None = None
) -> DataFrame:
    """Left join locations onto providers, producing one row per match and keeping unmatched providers."""
    return left_join_many(providers, geo_df, ["provider_id"], is_hot)


def with_tier_and_radius_flag(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `tier` and `within_35_miles` to listings that already have rating and distance columns."""
    return with_tier(df, rules).withColumn(
        "within_35_miles", within_radius(F.col("distance_mi"), rules.radius_mi)
    )


def tiered_directory(
    providers: DataFrame, history: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every listing with its latest rating and tier."""
    is_hot = detect_hot_join_keys(["provider_id"], providers)
    return with_tier(
        attach_ratings(project_providers(providers), latest_ratings(history), is_hot),
        rules,
    )


def provider_map(
    providers: DataFrame,
    history: DataFrame,
    locations: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the tiered directory with coordinates, distance from the centre and the radius flag.

    Providers and locations are checked for hot keys in a single pass, which is skipped for small inputs. If there
    are no hot keys, each input is read once and both joins share the same partitioning.
    """
    is_hot = detect_hot_join_keys(["provider_id"], providers, locations)
    with_geo_df = attach_geo(
        project_providers(providers), provider_geo(locations, rules), is_hot
    )
    rated_df = attach_ratings(with_geo_df, latest_ratings(history), is_hot)
    return with_tier_and_radius_flag(rated_df, rules).select(*PROVIDER_MAP)


def deduplicated_map(
    providers: DataFrame,
    history: DataFrame,
    locations: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one map row per provider id, using its first listing (sorted nulls last) and southernmost location.

    `map_rows` is the id's row count in the full map. Listings and locations are deduplicated
    before joining, so the joins do not fan out and need no further shuffle.
    """
    detail_cols = [name for name in LISTING if name != "provider_id"]
    nulls_last_key = ", ".join(f"{name} IS NULL, {name}" for name in detail_cols)
    listings_df = (
        providers.filter("provider_id IS NOT NULL")
        .groupBy("provider_id")
        .agg(
            F.expr(f"min(struct({nulls_last_key})) AS listing"),
            F.expr("count(*) AS listing_rows"),
        )
    )
    points_df = (
        filter_located(locations)
        .groupBy("provider_id")
        .agg(F.expr("min(struct(lat, lon)) AS point"), F.expr("count(*) AS point_rows"))
    )
    joined_df = (
        listings_df.join(points_df, "provider_id", "left")
        .join(latest_ratings(history), "provider_id", "left")
        .selectExpr(
            "provider_id",
            *(f"listing.{name}" for name in detail_cols),
            "rating",
            "reviews_count",
            "point.*",
            "listing_rows * coalesce(point_rows, 1) AS map_rows",
        )
    )
    return with_tier_and_radius_flag(with_distance(joined_df, rules), rules).select(
        *PROVIDER_MAP, "map_rows"
    )
