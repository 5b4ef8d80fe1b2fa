"""Daily rating time series per provider and the tier changes derived from it.

The history is always deduplicated to one row per provider and day first. Downstream window partitions
therefore hold at most one row per calendar day, even for a skewed provider with a third of all rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.config import DEFAULT_RULES, TIERS, Rules
from tiermap.operators.ranking import first_per_step
from tiermap.operators.runs import latest_run_date
from tiermap.plans.directory.model import with_tier
from tiermap.plans.directory.recency import same_day_order, nan_ratings_to_null

_DAILY_WINDOW = "OVER (PARTITION BY provider_id ORDER BY fetched_at)"


def valid_observations(history: DataFrame) -> DataFrame:
    """Drop rows with a null `provider_id` or `fetched_at`, and convert NaN ratings to null."""
    return nan_ratings_to_null(
        history.filter("provider_id IS NOT NULL AND fetched_at IS NOT NULL")
    )


def daily_ratings(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate to one rating per provider and observed day, and add its tier. Date gaps are not filled."""
    ratings = valid_observations(history).select(
        "provider_id", "fetched_at", "rating", "reviews_count", "rating_source"
    )
    return with_tier(
        first_per_step(ratings, ["provider_id"], ["fetched_at"], same_day_order()),
        rules,
    )


def _with_previous_tier(daily: DataFrame) -> DataFrame:
    return daily.withColumn("previous_tier", F.expr(f"lag(tier) {_DAILY_WINDOW}"))


def compact_history(history: DataFrame) -> DataFrame:
    """Collapse consecutive observations with the same rating and review count into one row per period."""
    tracked_struct = "struct(rating, reviews_count)"
    return (
        daily_ratings(history)
        .withColumn(
            "is_new",
            F.expr(f"NOT {tracked_struct} <=> lag({tracked_struct}) {_DAILY_WINDOW}"),
        )
        .withColumn("stretch", F.expr(f"count_if(is_new) {_DAILY_WINDOW}"))
        .groupBy("provider_id", "stretch", "rating", "reviews_count")
        .agg(
            *map(
                F.expr,
                [
                    "min(fetched_at) AS first_day",
                    "max(fetched_at) AS last_day",
                    "count(*) AS day_count",
                ],
            )
        )
        .select(
            "provider_id",
            "first_day",
            "last_day",
            "rating",
            "reviews_count",
            "day_count",
        )
    )


def tier_transitions(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count transitions between consecutive observations by month and tier pair, including same-tier pairs.

    `share` is the pair's fraction of all transitions from `from_tier` in that month.
    """
    return (
        _with_previous_tier(daily_ratings(history, rules))
        .filter("previous_tier IS NOT NULL")
        .withColumnsRenamed({"previous_tier": "from_tier", "tier": "to_tier"})
        .groupBy(
            F.trunc("fetched_at", "month").alias("month_start"), "from_tier", "to_tier"
        )
        .agg(
            F.expr("count(*) AS pair_count"),
            F.expr("count(DISTINCT provider_id) AS provider_count"),
        )
        .withColumn(
            "share",
            F.expr(
                "pair_count / sum(pair_count) OVER (PARTITION BY month_start, from_tier)"
            ),
        )
    )


def tier_tenure(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each provider's tier as of the latest run date, its start date and the days spent in each tier.

    A tier is effective from its observation until the next. Observations dated after the latest run are ignored.
    """
    daily = daily_ratings(history, rules).withColumn(
        "last_day", F.to_date(latest_run_date(history))
    )
    intervals = _with_previous_tier(daily.filter("fetched_at <= last_day")).withColumn(
        "days",
        F.expr(
            f"datediff(coalesce(lead(fetched_at) {_DAILY_WINDOW}, last_day + 1), fetched_at)"
        ),
    )
    agg_exprs = [
        "max_by(tier, fetched_at) AS tier",
        "max(fetched_at) FILTER (WHERE NOT tier <=> previous_tier) AS since_day",
        "count_if(tier != previous_tier) AS change_count",
        *(
            f"sum(if(tier = '{tier}', days, 0)) AS {tier.lower()}_days"
            for tier in TIERS
        ),
    ]
    return intervals.groupBy("provider_id").agg(*map(F.expr, agg_exprs))


def tier_mix_by_day(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the providers in each tier on every day from the first run to the last.

    To avoid exploding providers to one row per day, each tier change emits +1 for the new tier and
    -1 for the previous one. The counts are running sums of those deltas.
    """
    deltas = (
        _with_previous_tier(daily_ratings(history, rules))
        .filter("NOT tier <=> previous_tier")
        .selectExpr(
            "fetched_at AS calendar_day",
            "stack(2, tier, 1, previous_tier, -1) AS (tier, change)",
        )
        .filter("tier IS NOT NULL")
    )
    date_spine = (
        history.selectExpr("sequence(date(min(run_date)), date(max(run_date))) AS days")
        .selectExpr(
            "explode(days) AS calendar_day", "0 AS change", "true AS is_charted"
        )
        .withColumn("tier", F.explode(F.lit(list(TIERS))))
    )
    return (
        deltas.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("calendar_day", "tier")
        .agg(F.expr("sum(change) AS change"), F.expr("any(is_charted) AS is_charted"))
        .withColumn(
            "provider_count",
            F.expr("sum(change) OVER (PARTITION BY tier ORDER BY calendar_day)"),
        )
        .filter("is_charted")
        .select("calendar_day", "tier", "provider_count")
    )
