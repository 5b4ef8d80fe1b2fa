"""Streaming jobs over ingested ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiermap.config import DEFAULT_RULES, Rules
from tiermap.operators.joins import join_skewed
from tiermap.plans.directory.model import provider_map, with_tier
from tiermap.plans.directory.recency import (
    LATEST_RATING,
    min_rating_sort_key,
    unpack_rating_sort_key,
)
from tiermap.schemas import PROVIDER_MAP, string_columns
from tiermap.sources.keyed_table import KeyedTable
from tiermap.sources.scratch import cached
from tiermap.sources.tables import empty_table
from tiermap.streaming.batch_log import BatchLog
from tiermap.streaming.job import StreamJob

ALERT = {
    **string_columns("provider_id", "run_date", "from_tier", "to_tier"),
    "rating": "double",
    "reviews_count": "bigint",
}


class LatestRatings(StreamJob):
    """Maintains the latest rating in one state row per provider. Late data never overwrites a newer rating."""

    inputs = ("rating_history",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self._latest = KeyedTable(
            spark, f"{folder}/latest_ratings", LATEST_RATING, ["provider_id"]
        )

    def stream(self) -> DataFrame:
        return unpack_rating_sort_key(
            min_rating_sort_key(self.arrivals("rating_history"), "provider_id")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._latest.upsert(batch)

    def result(self) -> DataFrame:
        return self._latest.read()


class ProviderMap(LatestRatings):
    """Maintains the latest ratings and the provider map serving table for static providers and locations.

    The first start initializes every provider as unrated. Each batch then reads only its providers' buckets
    and upserts only the map rows whose rating changed. A new provider directory requires a new output folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        providers: DataFrame,
        locations: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, inbox, folder)
        self._unrated = provider_map(
            providers, empty_table(spark, LATEST_RATING), locations, rules
        )
        self._rules = rules
        # Provider ids may be duplicated or null, so each map row gets a surrogate key.
        schema = {"row_id": "bigint", **PROVIDER_MAP}
        self._map = KeyedTable(
            spark, f"{folder}/provider_map", schema, ["row_id"], bucket_by="provider_id"
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        if not self._map.exists():
            self._map.replace(
                self._unrated.withColumn("row_id", F.monotonically_increasing_id())
            )
        return super().start(interval)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        upserted = self._latest.upsert(batch).selectExpr(
            "provider_id", "struct(rating, reviews_count) AS latest"
        )
        changed = (
            join_skewed(self._map.read_buckets_of(upserted), upserted, ["provider_id"])
            .filter("struct(rating, reviews_count) != latest")
            .selectExpr("* EXCEPT (rating, reviews_count)", "latest.*")
        )
        self._map.upsert(with_tier(changed, self._rules))

    def result(self) -> DataFrame:
        return self._map.read().drop("row_id")


class TierAlerts(StreamJob):
    """Emits an alert whenever a run changes a provider's tier.

    Runs must arrive atomically and in order: write each to a staging folder, then move it into the inbox.
    A batch may contain several runs. A provider's first rating does not trigger an alert.
    """

    inputs = ("rating_history",)
    # A batch size limit could split a run across micro-batches.
    batch_limits = {}

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, rules: Rules = DEFAULT_RULES
    ):
        super().__init__(spark, inbox, folder)
        self._rules = rules
        self._standings = KeyedTable(
            spark, f"{folder}/standings", LATEST_RATING, ["provider_id"]
        )
        self._alerts = BatchLog(spark, f"{folder}/alerts", ALERT, day="run_date")

    def stream(self) -> DataFrame:
        return (
            self.arrivals("rating_history")
            .filter("provider_id IS NOT NULL")
            .select(*LATEST_RATING, "run_date")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Stored ratings have a null run date, so they sort before the batch's runs.
        combined = self._standings.read().unionByName(batch, allowMissingColumns=True)
        per_run = min_rating_sort_key(combined, "provider_id", "run_date")
        window = "OVER (PARTITION BY provider_id ORDER BY run_date NULLS FIRST)"
        running_latest = unpack_rating_sort_key(
            per_run.withColumn("standing", F.expr(f"min(standing) {window}"))
        )
        transitions = with_tier(running_latest, self._rules).selectExpr(
            "*",
            f"lag(tier) {window} AS from_tier",
            "tier AS to_tier",
            f"lead(run_date) {window} IS NULL AS is_last",
        )
        with cached(transitions) as df:
            # Write alerts first. If the batch is retried after the ratings have been upserted, it detects
            # no tier changes and preserves the alerts from its first attempt.
            self._alerts.append(df.filter("from_tier != to_tier"), batch_id)
            self._standings.upsert(df.filter("is_last AND run_date IS NOT NULL"))

    def result(self) -> DataFrame:
        return self._alerts.read().drop("batch_id")
