"""Streaming jobs over API call logs, which may contain duplicate, late and out-of-order records."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermap.operators.asof import with_next_event
from tiermap.operators.joins import join_skewed
from tiermap.plans.lookup.responses import SUCCEEDED, top_match
from tiermap.schemas import string_columns
from tiermap.sources.keyed_table import KeyedTable
from tiermap.sources.scratch import cached
from tiermap.streaming.batch_log import BatchLog, LogRange
from tiermap.streaming.job import StreamJob

# `at` is the call time in epoch microseconds, since Spark writes no file statistics for timestamps by default.
_CLASSIFIED_CALL = {
    "request_id": "bigint",
    "at": "bigint",
    **string_columns("run_date", "text_query", "outcome"),
}
MATCH = _CLASSIFIED_CALL | {
    "places_id": "string",
    "rating": "double",
    "reviews_count": "bigint",
}
REJECT = _CLASSIFIED_CALL | {"detail": "string", "http_status": "int", "body": "string"}

# For the same reason, the window start is stored in epoch seconds.
_WINDOWED_CALL = {
    "service": "string",
    "start_s": "bigint",
    "day": "date",
    "request_id": "bigint",
    "http_status": "int",
    "elapsed_ms": "int",
}
_WINDOW = {"service": "string", "window_start": "timestamp"}
_WINDOW_METRICS = {
    "call_count": ("bigint", "count(*)"),
    "failed_count": ("bigint", f"count(*) - count_if({SUCCEEDED})"),
    "timeout_count": ("bigint", "count_if(http_status IS NULL)"),
    "throttled_count": ("bigint", "count_if(http_status = 429)"),
    "mean_elapsed_ms": ("double", "avg(elapsed_ms)"),
    "outage": ("boolean", f"2 * count_if({SUCCEEDED}) < count(*)"),
}

FOLLOW_UP = {
    "request_id": "bigint",
    "places_id": "string",
    "detail_request_id": "bigint",
    "wait_ms": "bigint",
}

_MICROSECOND = datetime.timedelta(microseconds=1)


def _utc_day_sql(timestamp_expr: str) -> str:
    """Return a SQL expression for the UTC date column `day`, independent of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_expr}) / 86400))) AS day"


class ResponseIngest(StreamJob):
    """Routes each search call, exactly once, to the matches or rejects table. Rejects keep the raw response body."""

    inputs = ("search_responses",)

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self.matches = BatchLog(spark, f"{folder}/matches", MATCH, day="run_date")
        self.rejects = BatchLog(spark, f"{folder}/rejects", REJECT, day="run_date")

    def stream(self) -> DataFrame:
        classified = top_match(self.arrivals("search_responses")).withColumn(
            "at", F.unix_micros("requested_at")
        )
        return classified.withColumn(
            "body", F.expr("if(outcome = 'matched', NULL, body)")
        ).select(*(MATCH | REJECT))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as calls:
            # Duplicates are identical, so deduplication only needs to scan this batch's time range.
            batch_range = self.matches.extent_of(calls, "at")
            for table, predicate in (
                (self.matches, "outcome = 'matched'"),
                (self.rejects, "outcome != 'matched'"),
            ):
                existing = table.read_extent(batch_range).filter(
                    f"batch_id < {batch_id}"
                )
                table.append(
                    calls.filter(predicate).join(existing, "request_id", "left_anti"),
                    batch_id,
                )

    def result(self) -> DataFrame:
        calls = self.matches.read().unionByName(
            self.rejects.read(), allowMissingColumns=True
        )
        return calls.select(*MATCH).drop("at")


class LookupHealth(StreamJob):
    """Aggregates failures, timeouts, throttling and latency for both lookup services in tumbling windows.

    A window is flagged as an `outage` if more than half of its calls failed. Windows affected by a
    batch are recomputed from the call log, which handles both late and duplicate calls.
    """

    inputs = ("search_responses", "detail_responses")

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, window_minutes: int = 10
    ):
        super().__init__(spark, inbox, folder)
        self._window_s = window_minutes * 60
        metric_schema = {
            name: data_type for name, (data_type, _) in _WINDOW_METRICS.items()
        }
        self._calls = BatchLog(spark, f"{folder}/calls", _WINDOWED_CALL, day="day")
        self._windows = KeyedTable(
            spark, f"{folder}/windows", _WINDOW | metric_schema, list(_WINDOW)
        )

    def stream(self) -> DataFrame:
        epoch_s = "unix_seconds(requested_at)"
        start_s = f"{epoch_s} - pmod({epoch_s}, {self._window_s})"
        day = _utc_day_sql(f"timestamp_seconds({start_s})")
        columns = [
            f"{start_s} AS start_s",
            day,
            "request_id",
            "http_status",
            "elapsed_ms",
        ]
        searches = self.arrivals("search_responses").selectExpr(
            "'search' AS service", *columns
        )
        return searches.union(
            self.arrivals("detail_responses").selectExpr(
                "'details' AS service", *columns
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as calls:
            self._calls.append(calls, batch_id)
            history = self._calls.read_extent(
                self._calls.extent_of(calls, "start_s")
            ).drop("batch_id")
            windows = calls.select("service", "start_s").distinct()
            window_calls = join_skewed(
                history, windows, windows.columns, "left_semi"
            ).distinct()
            metrics = [
                F.expr(f"{agg_expr} AS {name}")
                for name, (_, agg_expr) in _WINDOW_METRICS.items()
            ]
            window_start = F.timestamp_seconds("start_s").alias("window_start")
            self._windows.upsert(
                window_calls.groupBy("service", window_start).agg(*metrics)
            )

    def result(self) -> DataFrame:
        return self._windows.read()


class SearchDetails(StreamJob):
    """Joins each matched search to the first successful details call for its place within `max_wait`, if any.

    A stream-stream join would need a watermark, and would pair every search for a business chain with every
    details call. Instead, both sides are logged, and the join is recomputed for searches that a batch may affect.
    """

    inputs = ("search_responses", "detail_responses")

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        max_wait: datetime.timedelta = datetime.timedelta(hours=2),
    ):
        super().__init__(spark, inbox, folder)
        self._max_wait_us = max_wait // _MICROSECOND
        self._day_gaps = [datetime.timedelta(days) for days in range(max_wait.days + 2)]
        schema = {
            "is_search": "boolean",
            "request_id": "bigint",
            "places_id": "string",
            "at": "bigint",
            "day": "date",
        }
        self._calls = BatchLog(spark, f"{folder}/calls", schema, day="day")
        self._follow_ups = KeyedTable(
            spark, f"{folder}/follow_ups", FOLLOW_UP, ["request_id"]
        )

    def stream(self) -> DataFrame:
        columns = [
            "request_id",
            "places_id",
            "unix_micros(requested_at) AS at",
            _utc_day_sql("requested_at"),
        ]
        searches = top_match(self.arrivals("search_responses")).selectExpr(
            "true AS is_search", *columns
        )
        return searches.union(
            self.arrivals("detail_responses")
            .filter(SUCCEEDED)
            .selectExpr("false", *columns)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as cached_batch:
            calls = cached_batch.filter("places_id IS NOT NULL")
            self._calls.append(calls, batch_id)
            bounds = self._calls.extent_of(calls, "at")
            search_days = {
                day - offset for day in bounds.days for offset in self._day_gaps
            }
            scan_days = frozenset(
                day + offset for day in search_days for offset in self._day_gaps
            )
            # A new call can affect searches up to `max_wait` earlier, and each search looks up to `max_wait` ahead.
            wait_us = self._max_wait_us
            history = self._calls.read_extent(
                LogRange(scan_days, "at", bounds.low - wait_us, bounds.high + wait_us)
            )
            time_ranges = calls.groupBy("places_id").agg(
                F.min("at").alias("first_at"), F.max("at").alias("last_at")
            )
            in_range = f"at BETWEEN first_at - {wait_us} AND last_at + {wait_us}"
            with cached(
                join_skewed(history, time_ranges, ["places_id"]).filter(in_range)
            ) as candidates:
                affected = candidates.filter("is_search AND at <= last_at").filter(
                    F.col("day").isin(search_days)
                )
                searches = affected.select("request_id", "places_id", "at").distinct()
                self._follow_ups.upsert(
                    self._resolve(searches, candidates.filter("NOT is_search"))
                )

    def _resolve(self, searches: DataFrame, details: DataFrame) -> DataFrame:
        minute_us = datetime.timedelta(minutes=1) // _MICROSECOND
        return (
            with_next_event(
                searches,
                details.withColumnRenamed("request_id", "event_id"),
                "places_id",
                minute_us,
            )
            .withColumn(
                "event",
                F.expr(f"if(event.at - at <= {self._max_wait_us}, event, NULL)"),
            )
            .selectExpr(
                "*",
                "event.event_id AS detail_request_id",
                "(event.at - at) DIV 1000 AS wait_ms",
            )
        )

    def result(self) -> DataFrame:
        return self._follow_ups.read()
