"""Forecast tier drops and review counts from the ratings job's history.

Both models are backtests: they set a cutoff one horizon before the latest run, use only the data
fetched by then, and return their prediction alongside the actual outcome.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.config import DEFAULT_RULES, RATINGS_SOURCE, Rules
from tiermap.functions.tiers import tier_rank
from tiermap.operators.classifiers import with_probability
from tiermap.operators.runs import latest_run_date
from tiermap.plans.ratings.series import daily_ratings
from tiermap.plans.ratings.signals import ON_STAR_SCALE, daily_review_counts

HORIZON_DAYS = 56

# `floor` is the minimum rating for a provider's tier. Each `risk` is a sigmoid that approaches 1 below
# the floor and decays with the margin above it, scaled by the rating's standard deviation.
_RISK_SQL_TEMPLATE = (
    "1 / (1 + exp(least(({} - floor + 0.05) / (coalesce(spread, 0) / 2 + 0.03), 30)))"
)
DROP_FEATURES = {
    "closeness": "exp((floor - least(rating, 5) - 0.05) / (2 * coalesce(spread, 0) + 0.1))",
    "risk_at_mean": _RISK_SQL_TEMPLATE.format("mean_rating"),
    "risk_at_lowest": _RISK_SQL_TEMPLATE.format("min_rating"),
    "risk_on_trend": _RISK_SQL_TEMPLATE.format(
        "least(rating, 5) + 28 * coalesce(recent_slope, 0)"
    ),
    # The latest rating may come from an incorrect match with a higher-rated business.
    "risk_at_recent_lowest": _RISK_SQL_TEMPLATE.format("recent_min_rating"),
    "was_short_of_reviews": "was_short_of_reviews",
    # A highly rated provider drops to Bronze as soon as its review count is missing.
    "needs_review_count": "needs_review_count",
}


def _filter_lookup_ratings(history: DataFrame) -> DataFrame:
    return history.filter(F.col("source") == RATINGS_SOURCE)


def _build_examples_at_cutoffs(
    history: DataFrame, horizon_days: int, rules: Rules
) -> DataFrame:
    """Build examples for Gold and Silver providers at cutoffs one and two horizons before the latest run.

    `ago` identifies the cutoff, and `dropped` flags a lower tier at the end of the following horizon.
    """
    observations = (
        daily_ratings(_filter_lookup_ratings(history), rules)
        .withColumns(
            {
                "newest_run": F.to_date(latest_run_date(history)),
                "rank": tier_rank(F.col("tier")),
            }
        )
        .selectExpr("*", "explode(array(1, 2)) AS ago")
        .selectExpr(
            "*", f"datediff(fetched_at, newest_run) + ago * {horizon_days} AS day"
        )
        .filter(f"ago = 1 OR day <= {horizon_days}")
    )
    history_filter = f"FILTER (WHERE day <= 0 AND {ON_STAR_SCALE})"
    recent_filter = f"FILTER (WHERE day BETWEEN -28 AND 0 AND {ON_STAR_SCALE})"
    agg_exprs = [
        "max_by(rank, day) FILTER (WHERE day <= 0) AS rank",
        "max_by(rating, day) FILTER (WHERE day <= 0) AS rating",
        "max_by(rank, day) FILTER (WHERE day > 0) AS final_rank",
        f"avg(rating) {history_filter} AS mean_rating",
        f"min(rating) {history_filter} AS min_rating",
        f"stddev_pop(rating) {history_filter} AS spread",
        f"min(rating) {recent_filter} AS recent_min_rating",
        f"min(reviews_count) {recent_filter} AS recent_min_reviews",
        f"regr_slope(rating, day) {recent_filter} AS recent_slope",
    ]
    return (
        observations.groupBy("provider_id", "ago")
        .agg(*map(F.expr, agg_exprs))
        .filter("rank < 3 AND final_rank IS NOT NULL")
        .selectExpr(
            "*",
            "if(rank = 1, 'Gold', 'Silver') AS tier",
            "final_rank > rank AS dropped",
            f"if(rank = 1, {rules.gold_rating}D, {rules.silver_rating}D) AS floor",
            f"rank = 1 AND recent_min_reviews < {rules.gold_reviews} AS was_short_of_reviews",
            f"rating >= {rules.gold_rating}D AS needs_review_count",
        )
    )


def predict_tier_drop(
    history: DataFrame, horizon_days: int = HORIZON_DAYS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the probability that a provider that is Gold or Silver at the cutoff drops to a lower tier.

    The model is trained on the horizon that ends at the cutoff.
    """
    features = _build_examples_at_cutoffs(history, horizon_days, rules)
    examples = features.withColumn("label", F.expr("if(ago = 2, dropped, NULL)"))
    scored = with_probability(
        examples, DROP_FEATURES, keep=["provider_id", "tier", "dropped", "ago"]
    )
    return scored.filter("ago = 1").drop("ago")


def forecast_review_counts(
    history: DataFrame, horizon_days: int = HORIZON_DAYS, min_days: int = 5
) -> DataFrame:
    """Forecast each provider's review count on its latest observed day by extrapolating from the cutoff.

    The growth rate (`pace`) is the median over rolling windows that look back up to eight observations.
    A day on which the search matched the wrong business skews two windows, but not the median.
    """
    window_start_sql = """first_value(struct(fetched_at, reviews_count))
        OVER (PARTITION BY provider_id ORDER BY fetched_at ROWS 8 PRECEDING)"""
    growth_rate_sql = "try_divide(reviews_count - start.reviews_count, datediff(fetched_at, start.fetched_at))"
    agg_exprs = [
        "count_if(is_known) AS known_days",
        "max(struct(fetched_at, reviews_count)) FILTER (WHERE is_known) AS known",
        "max(struct(fetched_at, reviews_count)) AS target",
        f"median({growth_rate_sql}) FILTER (WHERE is_known) AS pace",
    ]
    return (
        daily_review_counts(_filter_lookup_ratings(history))
        .withColumn(
            "is_known",
            F.col("fetched_at") <= F.date_sub(latest_run_date(history), horizon_days),
        )
        .withColumn("start", F.expr(window_start_sql))
        .groupBy("provider_id")
        .agg(*map(F.expr, agg_exprs))
        .filter(f"known_days >= {min_days} AND target.fetched_at > known.fetched_at")
        .selectExpr(
            "provider_id",
            "known.reviews_count AS last_known",
            "target.fetched_at AS target_day",
            "target.reviews_count AS actual_count",
            "known.reviews_count + greatest(pace, 0D) * datediff(target.fetched_at, known.fetched_at) AS forecast",
        )
    )
