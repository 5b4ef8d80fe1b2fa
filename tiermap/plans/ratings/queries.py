"""Rating report queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tiermap.plans.inputs import current_providers
from tiermap.plans.ratings import series, signals, sketches, staleness
from tiermap.sources.catalog import materialize
from tiermap.sources.lake import Lake
from tiermap.sources.tables import read_table


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_history")


def daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one rating and tier per provider and observed day."""
    return series.daily_ratings(_read_history(spark, data_dir))


def compact_rating_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Materialize periods of unchanged rating and review count as the silver table `rating_periods`."""
    periods = series.compact_history(_read_history(spark, data_dir))
    return materialize(periods, Lake.at(spark, output), "silver", "rating_periods")


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count promotions, demotions and same-tier transitions by month."""
    return series.tier_transitions(_read_history(spark, data_dir))


def tier_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's current tier, its start date and the days spent in each tier."""
    return series.tier_tenure(_read_history(spark, data_dir))


def tier_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the providers in each tier on every calendar day."""
    return series.tier_mix_by_day(_read_history(spark, data_dir))


def review_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review count growth over trailing four-week periods."""
    return signals.review_growth(_read_history(spark, data_dir))


def rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating trend as a regression slope per provider and source."""
    return signals.rating_trends(_read_history(spark, data_dir))


def rating_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in the history: place ID changes, review count drops and rating jumps."""
    return signals.rating_anomalies(_read_history(spark, data_dir))


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement between sources for the same provider and day."""
    return signals.source_agreement(_read_history(spark, data_dir))


def refresh_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current providers with a missing or stale rating, ranked by lookup priority."""
    return staleness.refresh_queue(
        current_providers(spark, data_dir), _read_history(spark, data_dir)
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct provider and place counts for each source, per month and overall."""
    return sketches.approx_distinct_coverage(_read_history(spark, data_dir))


def approx_review_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of ratings and review counts per source."""
    return sketches.approx_review_quantiles(_read_history(spark, data_dir))


def approx_frequent_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent places (heavy hitters) in the history."""
    return sketches.approx_frequent_places(_read_history(spark, data_dir))
