"""Provider map aggregates that are small enough for a dashboard to load in full."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermap.config import DEFAULT_RULES, TIERS, Rules
from tiermap.functions.tiers import tier
from tiermap.operators.medians import exact_median
from tiermap.plans.ratings.signals import ON_STAR_SCALE
from tiermap.sources.scratch import checkpoint

# Maps each dashboard filter to the bit set in the `rolled_up` bitmask when that filter is not applied.
FILTER_BITS = {"category": 4, "tier": 2, "within_35_miles": 1}
_CUBE_KEYS = ("rolled_up", *FILTER_BITS)

_MERCATOR_MAX_LAT = 85.05


def _cube_cells() -> Column:
    """Build an array with one `_CUBE_KEYS` struct per grouping set. Rolled-up dimensions are null."""

    def build_cell(rolled_up: int) -> Column:
        dims = (
            F.when(F.lit(not rolled_up & bit), F.col(name)).alias(name)
            for name, bit in FILTER_BITS.items()
        )
        return F.struct(F.lit(rolled_up).alias("rolled_up"), *dims)

    return F.array(*map(build_cell, range(sum(FILTER_BITS.values()) + 1)))


def _aggregate_counts_and_means(provider_map_df: DataFrame) -> DataFrame:
    """Compute the row count, distinct provider count and mean rating per cube cell.

    Repartitioning by provider before exploding the cells avoids an extra shuffle for the distinct count.
    """
    valid_rating = F.when(F.expr(ON_STAR_SCALE), F.col("rating"))
    per_provider_df = provider_map_df.groupBy("provider_id", *FILTER_BITS).agg(
        F.count("*").alias("row_count"),
        F.sum(valid_rating).alias("stars"),
        F.count(valid_rating).alias("rated"),
    )
    return (
        per_provider_df.repartition("provider_id")
        .select("provider_id", "row_count", "stars", "rated", F.inline(_cube_cells()))
        .groupBy(*_CUBE_KEYS)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count_distinct("provider_id").alias("provider_count"),
            F.try_divide(F.sum("stars"), F.sum("rated")).alias("mean_rating"),
        )
    )


def dashboard_totals(provider_map_df: DataFrame) -> DataFrame:
    """Compute row count, provider count, mean rating and exact median distance for every filter combination.

    Rolled-up dimensions are null; `rolled_up` distinguishes them from actual nulls, such as a null category.
    """
    df = checkpoint(
        provider_map_df.select(*FILTER_BITS, "provider_id", "rating", "distance_mi")
    )
    totals_df = _aggregate_counts_and_means(df).alias("totals")
    medians_df = exact_median(
        df, [*FILTER_BITS], "distance_mi", "median_distance_mi", groups=_cube_cells()
    ).alias("medians")
    join_condition = F.expr(
        " AND ".join(f"totals.{key} <=> medians.{key}" for key in _CUBE_KEYS)
    )
    return totals_df.join(medians_df, join_condition, "left").select(
        "totals.*", "median_distance_mi"
    )


def distance_rings(providers_df: DataFrame, width_mi: int = 5) -> DataFrame:
    """Count located providers by tier and distance ring, with cumulative totals outward from the centre."""
    outer_mi = F.expr(
        f"int(greatest(ceil(distance_mi / {width_mi}), 1) * {width_mi}) AS outer_mi"
    )
    return (
        providers_df.filter("distance_mi IS NOT NULL")
        .groupBy("tier", outer_mi)
        .agg(F.expr("count(*) AS provider_count"))
        .withColumn(
            "cumulative_count",
            F.expr("sum(provider_count) OVER (PARTITION BY tier ORDER BY outer_mi)"),
        )
        .withColumn(
            "cumulative_share",
            F.expr("cumulative_count / sum(provider_count) OVER (PARTITION BY tier)"),
        )
    )


def map_tiles(
    providers_df: DataFrame, min_zoom: int = 4, max_zoom: int = 14
) -> DataFrame:
    """Count providers by tier in each Web Mercator tile at each zoom level.

    Providers are counted once at `max_zoom`, and those counts are rolled up to the lower zoom levels.
    """
    tiles_per_axis = 2**max_zoom
    max_zoom_coords = [
        f"pmod(floor({tiles_per_axis} * (lon + 180) / 360 % {tiles_per_axis}), {tiles_per_axis}) AS x",
        f"floor({tiles_per_axis} * (1 - asinh(tan(radians(lat))) / pi()) / 2) AS y",
    ]
    tile_coords = [
        f"int(shiftright({axis}, {max_zoom} - zoom)) AS tile_{axis}" for axis in "xy"
    ]
    counts = {"provider_count": "count(*)"} | {
        f"{name.lower()}_count": f"count_if(tier = '{name}')" for name in TIERS
    }
    return (
        providers_df.filter(f"abs(lat) <= {_MERCATOR_MAX_LAT}")
        .groupBy(*map(F.expr, max_zoom_coords))
        .agg(*(F.expr(f"{count_sql} AS {name}") for name, count_sql in counts.items()))
        .selectExpr("*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom")
        .groupBy("zoom", *map(F.expr, tile_coords))
        .agg(*(F.sum(name).alias(name) for name in counts))
    )


def tier_threshold_sweep(
    directory_df: DataFrame,
    gold_ratings: Sequence[float] = (3.6, 3.8, 4.0, 4.2, 4.5),
    gold_reviews: Sequence[int] = (10, 30, 50, 100),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute tier counts and the number of rows that would change tier for each pair of Gold thresholds."""
    scenarios = ", ".join(
        f"struct({rating}D, {reviews})"
        for rating, reviews in product(gold_ratings, gold_reviews)
    )
    new_tier = tier(
        *map(F.col, ("rating", "reviews_count", "gold_rating", "min_reviews")),
        rules.silver_rating,
    )
    counts = [
        f"sum(if(new_tier = '{name}', count, 0)) AS {name.lower()}_rows"
        for name in TIERS
    ]
    # A zero-count placeholder row keeps every scenario in the result when the directory is empty.
    placeholder_df = directory_df.sparkSession.sql("SELECT 0L AS count")
    return (
        directory_df.groupBy("rating", "reviews_count", "tier")
        .count()
        .unionByName(placeholder_df, allowMissingColumns=True)
        .selectExpr("*", f"inline(array({scenarios})) AS (gold_rating, min_reviews)")
        .withColumn("new_tier", new_tier)
        .groupBy("gold_rating", "min_reviews")
        .agg(
            *map(F.expr, [*counts, "sum(if(new_tier != tier, count, 0)) AS moved_rows"])
        )
    )
