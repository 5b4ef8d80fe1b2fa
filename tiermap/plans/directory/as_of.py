"""Point-in-time reconstruction of the provider map."""

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiermap.config import DEFAULT_RULES, Rules
from tiermap.functions.tiers import tier_rank
from tiermap.operators.joins import detect_hot_join_keys, left_join_many, left_join_one
from tiermap.operators.runs import run_dates, with_run_labels
from tiermap.plans.directory.locations import filter_located, with_distance
from tiermap.plans.directory.model import with_tier_and_radius_flag
from tiermap.plans.directory.recency import (
    RATING_SORT_KEY,
    latest_rating_candidates,
    nan_ratings_to_null,
)
from tiermap.schemas import LISTING, PROVIDER_MAP

_KEYS = ["provider_id", "as_of"]


def _ratings_as_of(
    history_df: DataFrame, listings_df: DataFrame, dates: list[str]
) -> DataFrame:
    """Return the latest rating ingested on or before each date, for the providers listed on that date.

    Each rating is assigned only to the first as-of date on or after its run, and the latest rating is
    forward-filled from there. This reads the history once, regardless of the number of dates.
    """
    eligible_runs = [run for run in run_dates(history_df) if dates and run <= dates[-1]]
    run_labels = [(run, dates[bisect_left(dates, run)]) for run in eligible_runs]
    candidates_df = latest_rating_candidates(
        with_run_labels(nan_ratings_to_null(history_df), ["as_of"], run_labels), *_KEYS
    )
    return (
        candidates_df.selectExpr(*_KEYS, f"{RATING_SORT_KEY} AS standing")
        .unionByName(listings_df.select(*_KEYS), allowMissingColumns=True)
        .groupBy(*_KEYS)
        .agg(F.min("standing").alias("standing"))
        .withColumn(
            "standing",
            F.min("standing").over(Window.partitionBy("provider_id").orderBy("as_of")),
        )
        .select(*_KEYS, "standing.rating", "standing.reviews_count")
    )


def _geo_as_of(locations_df: DataFrame, dates: list[str], rules: Rules) -> DataFrame:
    """Return coordinates and distances from the latest locations run on or before each date."""
    runs = run_dates(locations_df)
    effective_runs = [
        (runs[bisect_right(runs, date) - 1], date)
        for date in dates
        if runs and runs[0] <= date
    ]
    points_df = with_distance(filter_located(locations_df), rules)
    return with_run_labels(points_df, ["as_of"], effective_runs).select(
        *_KEYS, "lat", "lon", "distance_mi"
    )


def provider_map_as_of(
    snapshots_df: DataFrame,
    history_df: DataFrame,
    locations_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the provider map for each snapshot date (`as_of`), using only data ingested by that date.

    The cutoff uses a rating's ingestion date, not its observation date, so later runs never change past results.
    """
    dates = run_dates(snapshots_df)
    listings_df = snapshots_df.selectExpr("run_date AS as_of", *LISTING)
    is_hot = detect_hot_join_keys(["provider_id"], snapshots_df, locations_df)
    with_geo_df = left_join_many(
        listings_df, _geo_as_of(locations_df, dates, rules), _KEYS, is_hot
    )
    rated_df = left_join_one(
        with_geo_df, _ratings_as_of(history_df, listings_df, dates), _KEYS, is_hot
    )
    return with_tier_and_radius_flag(rated_df, rules).select("as_of", *PROVIDER_MAP)


def map_changes(map_history_df: DataFrame, dates: list[str]) -> DataFrame:
    """Count tier, location and radius changes per date, for providers also listed on the previous date.

    A spike in any count suggests the run should be reviewed before publishing. A provider with
    multiple map rows counts as located or nearby if any of its rows is.
    """
    state = F.struct(
        F.min(tier_rank(F.col("tier"))).alias("rank"),
        F.expr("any(lat IS NOT NULL) AS is_located"),
        F.expr("any(within_35_miles) AS is_nearby"),
    )
    valid_df = map_history_df.filter("provider_id IS NOT NULL")
    states_df = valid_df.groupBy("provider_id", F.col("as_of").alias("run_date")).agg(
        state.alias("now")
    )
    window_sql = "OVER (PARTITION BY provider_id ORDER BY run_date)"
    conditions = {
        "promoted": "now.rank < before.rank",
        "demoted": "now.rank > before.rank",
        "newly_located": "now.is_located > before.is_located",
        "lost_location": "now.is_located < before.is_located",
        "entered_radius": "now.is_nearby > before.is_nearby",
        "left_radius": "now.is_nearby < before.is_nearby",
    }
    counts = [
        "count(*) AS provider_count",
        *(f"count_if({cond}) AS {name}" for name, cond in conditions.items()),
    ]
    return (
        with_run_labels(states_df, ["last_date"], list(zip(dates, [None, *dates])))
        .withColumn(
            "before",
            F.expr(
                f"if(lag(run_date) {window_sql} = last_date, lag(now) {window_sql}, NULL)"
            ),
        )
        .filter("before IS NOT NULL")
        .groupBy(F.col("run_date").alias("as_of"))
        .agg(*map(F.expr, counts))
    )
