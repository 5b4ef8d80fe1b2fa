"""Tables updated incrementally by merging one run at a time, without rescanning the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermap.operators.ranking import first_per_key
from tiermap.plans.directory.locations import filter_located
from tiermap.plans.directory.recency import (
    LATEST_RATING,
    recency_order,
    nan_ratings_to_null,
)
from tiermap.sources.keyed_table import KeyedTable

MERGED_RATING = LATEST_RATING | {"run_date": "string"}

KNOWN_LOCATION = {
    "provider_id": "string",
    "place_id": "string",
    "lat": "double",
    "lon": "double",
    "run_date": "string",
    "first_located": "string",
}


def latest_ratings_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each provider's latest rating and the run that first ingested it."""
    return KeyedTable(spark, path, MERGED_RATING, ["provider_id"])


def merge_ratings(table: KeyedTable, ratings_df: DataFrame) -> None:
    """Merge incoming ratings into the table. Merges are idempotent and order-independent.

    Each run covers nearly every provider, so the table is overwritten rather than upserted.
    """
    updates_df = nan_ratings_to_null(
        ratings_df.filter("provider_id IS NOT NULL").select(*MERGED_RATING)
    )
    table.replace(
        first_per_key(
            table.read().union(updates_df),
            ["provider_id"],
            [*recency_order(), "run_date"],
        )
    )


def known_locations_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each provider's last valid location and the first and latest runs that located it."""
    return KeyedTable(spark, path, KNOWN_LOCATION, ["provider_id"])


def merge_locations(table: KeyedTable, locations_df: DataFrame) -> None:
    """Upsert valid locations from one or more runs. Providers with no valid update keep their stored location.

    Only incoming provider ids are compared, and only new or changed rows are written.
    """
    valid_df = filter_located(
        locations_df.filter("provider_id IS NOT NULL")
    ).withColumn("first_located", F.col("run_date"))
    updates_df = valid_df.select(*KNOWN_LOCATION)
    existing_df = table.read().join(
        updates_df.select("provider_id").distinct(), "provider_id", "left_semi"
    )
    latest_sql = "min(struct(-unix_date(date(run_date)), lat, lon, place_id IS NULL, place_id, run_date)) AS best"
    table.upsert(
        existing_df.withColumn("before", F.struct(*KNOWN_LOCATION))
        .unionByName(updates_df, allowMissingColumns=True)
        .groupBy("provider_id")
        .agg(
            F.expr(latest_sql),
            F.min("first_located").alias("first_located"),
            F.min("before").alias("before"),
        )
        .select("provider_id", "best.*", "first_located", "before")
        .filter(~F.struct(*KNOWN_LOCATION).eqNullSafe(F.col("before")))
    )


def known_locations(table: KeyedTable, current_run_date: str | None) -> DataFrame:
    """Read the table, flagging locations that predate the current run as `carried_over`."""
    return table.read().withColumn(
        "carried_over", F.col("run_date") < F.lit(current_run_date)
    )
