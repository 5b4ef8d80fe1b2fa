"""Recorded and live clients for the places service, returning raw search and details response logs."""

import math
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.schemas import CALL, to_ddl
from tiermap.sources.files import FileSystem, escape_glob
from tiermap.sources.scratch import checkpoint, materialize_scratch_table

# Takes a request, the access key and a timeout in seconds; returns the HTTP status and the body.
Fetch = Callable[[str, str, float], tuple[int, str]]


class PlacesService(Protocol):
    """Interface for place lookups. Results are log rows with the lookup key and the `schemas.CALL` columns."""

    def search(self, requests_df: DataFrame, run_date: str) -> DataFrame:
        """Return the run's search call log for the given `text_query` and `request_body` rows."""

    def details(self, places_df: DataFrame, run_date: str) -> DataFrame:
        """Return the run's details call log for the given `places_id` rows."""


@dataclass(frozen=True)
class RecordedService:
    """Replays logged calls. A lookup that is not in the log has no response."""

    search_log: DataFrame
    detail_log: DataFrame | None = None

    def search(self, requests_df: DataFrame, run_date: str) -> DataFrame:
        return self.search_log.where(F.col("run_date") == run_date)

    def details(self, places_df: DataFrame, run_date: str) -> DataFrame:
        if self.detail_log is None:
            raise ValueError("Looking up details needs a detail_log")
        return self.detail_log.where(F.col("run_date") == run_date)


@dataclass(frozen=True)
class CallLimits:
    """API call limits. Concurrency is capped at `tasks * calls_per_task`, regardless of cluster size."""

    tasks: int = 8
    calls_per_task: int = 4
    timeout_s: float = 20.0
    # Fail the batch if timed-out calls hold all of a task's slots for this long. Its requests are sent on restart.
    stall_s: float = 300.0
    # Approximate batch size. Responses are written after each batch, so a crash repeats at most one batch of calls.
    calls_per_wave: int = 100_000


class _ServiceClient:
    """Executes the API calls for one Spark task, converting failed calls into responses with a null status."""

    def __init__(self, fetch: Fetch, access_key: str, limits: CallLimits):
        self._fetch = fetch
        self._access_key = access_key
        self._timeout_s = limits.timeout_s
        self._stall_s = limits.stall_s
        self._slots = threading.Semaphore(limits.calls_per_task)
        self._next_in_line = threading.Lock()
        self._has_stalled = False

    def __call__(
        self, request: str
    ) -> tuple[int, int | None, int, str | None, str | None]:
        # A timed-out fetch is abandoned but holds its semaphore slot until it returns. Only one request waits on the
        # semaphore at a time, so other requests cannot starve it until it hits the stall timeout.
        with self._next_in_line:
            if self._has_stalled or not self._slots.acquire(timeout=self._stall_s):
                self._has_stalled = True
                raise TimeoutError(
                    f"No call has returned for {self._stall_s} s, so no further request can be sent"
                )
        start_time = time.time()
        results = [(None, None, TimeoutError.__name__)]
        thread = threading.Thread(
            target=lambda: results.append(self._attempt(request)), daemon=True
        )
        thread.start()
        thread.join(self._timeout_s)
        status, body, error_type = results[-1]
        return (
            int(start_time * 1e6),
            status,
            int((time.time() - start_time) * 1e3),
            body,
            error_type,
        )

    def _attempt(self, request: str) -> tuple[int | None, str | None, str | None]:
        try:
            status, body = self._fetch(request, self._access_key, self._timeout_s)
            return status, body, None
        except Exception as error:
            # Record only the exception type, because the message could leak the access key.
            return None, None, type(error).__name__
        finally:
            self._slots.release()


def _execute_requests(
    requests_df: DataFrame, fetch: Fetch, access_key: str, limits: CallLimits
) -> DataFrame:
    """Make one API call per (`key`, `request`) row, without retries."""
    schema = {
        "started_us": "bigint",
        "http_status": "int",
        "elapsed_ms": "int",
        "body": "string",
        "failure": "string",
    }

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = _ServiceClient(fetch, access_key, limits)
        with ThreadPoolExecutor(limits.calls_per_task) as pool:
            for batch in batches:
                responses = pd.DataFrame(
                    pool.map(client, batch["request"]),
                    columns=list(schema),
                    dtype=object,
                )
                yield responses.assign(key=batch["key"].to_numpy())

    return requests_df.repartition(limits.tasks, "key").mapInPandas(
        fetch_batches, to_ddl(schema | {"key": "string"})
    )


def _split_into_batches(requests_df: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Split rows with unique `key`s into batches of about `batch_size`, each readable without scanning the others."""
    requests_df = checkpoint(requests_df)
    num_batches = math.ceil(requests_df.count() / batch_size)
    if num_batches <= 1:
        yield requests_df
        return
    batched_df = requests_df.withColumn(
        "wave", F.pmod(F.xxhash64("key"), F.lit(num_batches))
    )
    materialized_df = materialize_scratch_table(
        batched_df.repartition("wave"), "waves", partition_by="wave"
    )
    for batch_id in range(num_batches):
        yield materialized_df.where(F.col("wave") == batch_id).drop("wave")


@dataclass(frozen=True)
class LiveService:
    """Calls the service through the supplied fetch functions and logs the responses under `folder`.

    API calls are billed, and Spark recomputes a DataFrame for every action. To avoid repeat calls, requests are
    deduplicated, responses are written batch by batch before being read, and requests already logged for the run
    are skipped. The access key is passed to tasks but is never written to a column or file.
    """

    folder: str
    access_key: str | None = field(repr=False)
    fetch_search: Fetch
    fetch_details: Fetch | None = None
    limits: CallLimits = CallLimits()

    def __post_init__(self) -> None:
        if not self.access_key:
            raise ValueError("The places service needs an access key")

    def search(self, requests_df: DataFrame, run_date: str) -> DataFrame:
        lookups_df = requests_df.selectExpr(
            "text_query AS key", "request_body AS request"
        )
        return self._log(
            lookups_df, self.fetch_search, "search", "text_query", run_date
        )

    def details(self, places_df: DataFrame, run_date: str) -> DataFrame:
        if self.fetch_details is None:
            raise ValueError("Looking up details needs a fetch_details function")
        lookups_df = places_df.where("places_id IS NOT NULL").selectExpr(
            "places_id AS key", "places_id AS request"
        )
        return self._log(
            lookups_df, self.fetch_details, "details", "places_id", run_date
        )

    def _log(
        self,
        lookups_df: DataFrame,
        fetch: Fetch,
        endpoint: str,
        key: str,
        run_date: str,
    ) -> DataFrame:
        spark = lookups_df.sparkSession
        path = f"{self.folder}/{endpoint}/{run_date}"
        reader = spark.read.schema(to_ddl({key: "string", **CALL, "failure": "string"}))
        pending = lookups_df.distinct()
        if FileSystem(spark, path).exists(path):
            pending = pending.join(
                reader.parquet(escape_glob(path)).selectExpr(f"{key} AS key"),
                "key",
                "left_anti",
            )
        metadata_columns = {
            key: F.col("key"),
            "request_id": F.xxhash64("key", F.lit(run_date)),
            "run_date": F.lit(run_date),
            "requested_at": F.timestamp_micros("started_us"),
        }
        for batch_df in _split_into_batches(pending, self.limits.calls_per_wave):
            calls_df = _execute_requests(
                batch_df, fetch, self.access_key, self.limits
            ).withColumns(metadata_columns)
            calls_df.select(key, *CALL, "failure").write.mode("append").parquet(path)
        return reader.parquet(escape_glob(path))
