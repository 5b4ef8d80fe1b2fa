"""Review growth, rating trends and anomalies per source. Sources count reviews differently and are never mixed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.config import DEFAULT_RULES, Rules
from tiermap.operators.ranking import Order, first_per_step
from tiermap.plans.directory.model import with_tier
from tiermap.plans.ratings.series import valid_observations

ON_STAR_SCALE = "rating BETWEEN 1 AND 5"

_DAILY_KEYS = ["provider_id", "source", "fetched_at"]


def _deduplicate_daily(ratings: DataFrame, order_by: Order) -> DataFrame:
    """Keep the first row per provider, source and day, ranked by `order_by`."""
    return first_per_step(ratings, ["provider_id"], ["source", "fetched_at"], order_by)


def daily_review_counts(history: DataFrame) -> DataFrame:
    """Return the maximum review count per provider, source and day. Negative counts are ignored."""
    valid_counts = (
        valid_observations(history)
        .filter("reviews_count >= 0")
        .select(*_DAILY_KEYS, "reviews_count")
    )
    return _deduplicate_daily(valid_counts, [F.desc("reviews_count")])


def review_growth(history: DataFrame, period_days: int = 28) -> DataFrame:
    """Compute each observed day's review growth since `base_day`, the latest one at least `period_days` earlier."""
    baseline_expr = f"""max(struct(fetched_at, reviews_count)) OVER (
        PARTITION BY provider_id, source ORDER BY unix_date(fetched_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND {period_days} PRECEDING
    )"""
    growth_expr = "reviews_count - base.reviews_count"
    return (
        daily_review_counts(history)
        .withColumn("base", F.expr(baseline_expr))
        .selectExpr(
            *_DAILY_KEYS,
            "reviews_count",
            "base.fetched_at AS base_day",
            f"{growth_expr} AS gained",
            f"({growth_expr}) / datediff(fetched_at, base.fetched_at) AS gained_per_day",
        )
    )


def rating_trends(history: DataFrame, min_days: int = 5) -> DataFrame:
    """Compute the mean, range and least-squares slope of daily ratings per provider and source."""
    agg_exprs = [
        "count(*) AS day_count",
        "avg(rating) AS mean_rating",
        "min(rating) AS min_rating",
        "max(rating) AS max_rating",
        "30 * regr_slope(rating, unix_date(fetched_at)) AS slope_per_30_days",
    ]
    return (
        valid_observations(history)
        .filter(ON_STAR_SCALE)
        .groupBy(*_DAILY_KEYS)
        .agg(F.max("rating").alias("rating"))
        .groupBy("provider_id", "source")
        .agg(*map(F.expr, agg_exprs))
        .filter(f"day_count >= {min_days}")
        .withColumn(
            "slope_per_30_days",
            F.expr("if(abs(slope_per_30_days) < 1e-9, 0D, slope_per_30_days)"),
        )
    )


def rating_anomalies(
    history: DataFrame, jump_threshold: float = 0.45, drop_percent: int = 10
) -> DataFrame:
    """Return observations with a place ID change, review count drop or rating jump since the previous one."""
    order_by = [
        F.desc_nulls_last("rating"),
        F.desc_nulls_last("reviews_count"),
        F.asc_nulls_last("places_id"),
    ]
    previous_expr = """lag(struct(fetched_at, places_id, rating, reviews_count))
        OVER (PARTITION BY provider_id, source ORDER BY fetched_at)"""
    flag_conditions = {
        "place_switched": "places_id != previous.places_id",
        # Decimal arithmetic keeps the comparison exact and avoids overflow.
        "count_dropped": f"""previous.reviews_count > 0
            AND reviews_count * 100BD < previous.reviews_count * {100 - drop_percent}BD""",
        "rating_jumped": f"rating != previous.rating AND abs(rating - previous.rating) > {jump_threshold}",
    }
    return (
        _deduplicate_daily(valid_observations(history), order_by)
        .withColumn("previous", F.expr(previous_expr))
        .selectExpr(
            *_DAILY_KEYS,
            "previous.fetched_at AS previous_day",
            *(
                f"({condition}) IS TRUE AS {flag}"
                for flag, condition in flag_conditions.items()
            ),
        )
        .filter(" OR ".join(flag_conditions))
    )


def source_agreement(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute pairwise agreement between sources' ratings for the same provider and day.

    Ratings are deduplicated before pairing, so each provider-day group has one row per source.
    """
    order_by = [F.desc("rating"), F.desc_nulls_last("reviews_count")]
    valid_ratings = valid_observations(history).filter(ON_STAR_SCALE)
    daily = with_tier(
        first_per_step(
            valid_ratings, ["provider_id"], ["fetched_at", "source"], order_by
        ),
        rules,
    )
    pairs = (
        daily.groupBy("provider_id", "fetched_at")
        .agg(
            F.expr("sort_array(collect_list(struct(source, rating, tier))) AS readings")
        )
        .selectExpr("readings", "posexplode(readings) AS (position, a)")
        .selectExpr("a", "explode(slice(readings, position + 2, size(readings))) AS b")
    )
    agg_exprs = [
        "count(*) AS pair_count",
        "avg(a.rating) AS mean_a",
        "avg(b.rating) AS mean_b",
        "avg(abs(a.rating - b.rating)) AS mean_abs_gap",
        """if(
            min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating),
            try_divide(covar_pop(a.rating, b.rating), stddev_pop(a.rating) * stddev_pop(b.rating)),
            NULL
        ) AS correlation""",
        "count_if(a.tier != b.tier) AS tier_conflicts",
    ]
    return pairs.groupBy(
        F.expr("a.source AS source_a"), F.expr("b.source AS source_b")
    ).agg(*map(F.expr, agg_exprs))
