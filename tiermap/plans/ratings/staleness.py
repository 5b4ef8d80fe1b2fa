"""Prioritize providers for paid rating lookups by staleness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.operators.ranking import number_all


def refresh_queue(
    providers: DataFrame, history: DataFrame, max_age_days: int = 14
) -> DataFrame:
    """Return a snapshot's providers whose rating is missing or older than `max_age_days` as of its `run_date`.

    `queue_no` ranks never-fetched providers first, then the rest by oldest `last_fetched`.
    """
    valid_providers = providers.filter("provider_id IS NOT NULL")
    snapshot_dates = valid_providers.groupBy("provider_id").agg(
        F.expr("max(date(run_date)) AS today")
    )
    latest_fetches = history.groupBy("provider_id").agg(
        F.max("fetched_at").alias("last_fetched")
    )
    stale_providers = (
        snapshot_dates.join(latest_fetches, "provider_id", "left")
        .selectExpr(
            "provider_id", "last_fetched", "datediff(today, last_fetched) AS age_days"
        )
        .filter(f"age_days IS NULL OR age_days > {max_age_days}")
    )
    return number_all(
        stale_providers, [F.asc_nulls_first("last_fetched"), "provider_id"], "queue_no"
    )
