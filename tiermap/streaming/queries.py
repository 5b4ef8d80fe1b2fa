"""Queries that replay a streaming job over a folder of input tables and return its final stored result."""

from pyspark.sql import DataFrame, SparkSession

from tiermap.plans.inputs import current_locations, current_providers
from tiermap.sources.scratch import create_scratch_folder
from tiermap.streaming import lookups, ratings
from tiermap.streaming.replay import replay


def _get_job_folders(spark: SparkSession, output: str | None) -> tuple[str, str]:
    folder = output or create_scratch_folder(spark, "stream")
    return f"{folder}/inbox", folder


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return each provider's latest rating, updated incrementally as rating files arrive."""
    return replay(
        ratings.LatestRatings(spark, *_get_job_folders(spark, output)), data_dir
    )


def stream_provider_map(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the provider map serving table, updated incrementally as rating files arrive."""
    static_tables = current_providers(spark, data_dir), current_locations(
        spark, data_dir
    )
    return replay(
        ratings.ProviderMap(spark, *_get_job_folders(spark, output), *static_tables),
        data_dir,
    )


def stream_tier_alerts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return an alert for each provider tier change in the ingested runs."""
    return replay(ratings.TierAlerts(spark, *_get_job_folders(spark, output)), data_dir)


def stream_response_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the logged searches, deduplicated and classified as matches or rejects."""
    return replay(
        lookups.ResponseIngest(spark, *_get_job_folders(spark, output)), data_dir
    )


def stream_lookup_health(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return outage, throttling and latency metrics for both lookup services in ten-minute tumbling windows."""
    return replay(
        lookups.LookupHealth(spark, *_get_job_folders(spark, output)), data_dir
    )


def stream_search_details(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return each matched search with its first successful details call within two hours, if any."""
    return replay(
        lookups.SearchDetails(spark, *_get_job_folders(spark, output)), data_dir
    )
