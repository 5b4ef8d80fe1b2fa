"""Bronze layer ingestion for the rating history and current locations."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermap.config import DEFAULT_RULES, RATINGS_SOURCE, Rules
from tiermap.errors import DataQualityError
from tiermap.functions.dates import run_date_or_today
from tiermap.operators.runs import current_run_date, filter_by_run_date, run_dates
from tiermap.plans.directory.locations import (
    coordinate_violations,
    report_violations,
    typed_locations,
)
from tiermap.plans.lookup.enrich import match_providers, matches_to_ratings
from tiermap.plans.lookup.jobs import locate_places
from tiermap.schemas import LOCATION_FILE
from tiermap.sources.catalog import create_layers, materialize, refresh_if_present
from tiermap.sources.csv_tables import scan_run
from tiermap.sources.datasets import Dataset, get_ratings_dataset
from tiermap.sources.inbox import deliver_snapshots
from tiermap.sources.lake import Lake
from tiermap.sources.places import PlacesService
from tiermap.sources.scratch import checkpoint
from tiermap.sources.tables import store


def _empty_as_null(ratings: DataFrame) -> DataFrame:
    """Convert empty strings to null for consistent reads across file formats, since CSV cannot distinguish them."""
    return ratings.replace("", None)


def refresh_ratings_table(spark: SparkSession, lake: Lake) -> DataFrame:
    """Create or refresh the table over all landed ratings, and return it."""
    create_layers(spark, lake)
    return get_ratings_dataset(spark, lake).register(
        spark, lake.table("bronze", "ratings")
    )


def land_ratings(
    ratings: DataFrame, lake: Lake, source: str, run_date: str
) -> DataFrame:
    """Overwrite one partition with `ratings` and return the full ratings table."""
    get_ratings_dataset(ratings.sparkSession, lake).replace_partition(
        _empty_as_null(ratings), (source, run_date)
    )
    return refresh_ratings_table(ratings.sparkSession, lake)


def import_history(history: DataFrame, lake: Lake) -> None:
    """Bulk load ratings for multiple sources and runs, overwriting only the partitions present in `history`."""
    get_ratings_dataset(history.sparkSession, lake).replace_partitions(
        _empty_as_null(history)
    )
    refresh_if_present(history.sparkSession, lake.table("bronze", "ratings"))


def prepare_lake(lake: Lake, snapshots: DataFrame, history: DataFrame) -> str:
    """Bootstrap a lake: land the history, write the latest snapshot to the inbox and return its run date."""
    run_date = current_run_date(snapshots)
    deliver_snapshots(filter_by_run_date(snapshots, run_date), lake)
    import_history(history, lake)
    return run_date


def rebuildable_runs(snapshots: DataFrame, search_log: DataFrame) -> list[str]:
    """Return the run dates that have both a provider snapshot and logged searches."""
    return sorted(set(run_dates(snapshots)) & set(run_dates(search_log)))


def backfill_ratings(
    lake: Lake,
    snapshots: DataFrame,
    search_log: DataFrame,
    run_dates: Collection[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the ratings job's partitions for past runs from their logged searches, in one pass.

    Ratings use the run date even if the API calls were made later. Other partitions are unchanged,
    and an interrupted backfill is safe to rerun. Returns the full ratings table.

    Raises DataQualityError before overwriting anything if a date has no snapshot or no logged
    searches, since backfilling it could only lose its existing ratings.
    """
    dates = sorted({run_date_or_today(date) for date in run_dates})
    date_filter = F.col("run_date").isin(dates)
    snapshots = snapshots.filter(date_filter)
    search_log = search_log.filter(date_filter)
    if missing_dates := set(dates) - set(rebuildable_runs(snapshots, search_log)):
        raise DataQualityError(
            f"No snapshot or no logged searches for {', '.join(sorted(missing_dates))}"
        )
    ratings = matches_to_ratings(match_providers(snapshots, search_log, rules))
    with_keys = ratings.withColumns(
        {
            "source": F.lit(RATINGS_SOURCE),
            "run_date": F.col("fetched_at").cast("string"),
        }
    )
    dataset = get_ratings_dataset(snapshots.sparkSession, lake)
    rebuilt = checkpoint(_empty_as_null(with_keys))
    expected_partitions = {(RATINGS_SOURCE, date) for date in dates}
    dataset.replace_partitions(
        rebuilt, emptied=expected_partitions - dataset.partition_sizes(rebuilt).keys()
    )
    return refresh_ratings_table(snapshots.sparkSession, lake)


def backfill_locations(
    spark: SparkSession, lake: Lake, service: PlacesService, run_dates: Collection[str]
) -> DataFrame:
    """Rerun the details job for past runs from their landed ratings. Return all landed locations with typed columns.

    Each run overwrites only the details job's partition for its date, so runs are idempotent and order-independent.
    """
    for run_date in sorted(set(map(run_date_or_today, run_dates))):
        ratings = get_ratings_dataset(spark, lake).read_run(
            spark, RATINGS_SOURCE, run_date
        )
        locate_places(
            ratings,
            lake.locations,
            lake.quarantine("detail_rejects", run_date),
            run_date,
            service,
        )
    return typed_locations(Dataset(lake.locations, LOCATION_FILE).read(spark))


def load_locations(
    spark: SparkSession,
    lake: Lake,
    run_date: str,
    source: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the typed locations table with one run's landed files, and return it.

    Rows without usable coordinates are still loaded, but are also reported and quarantined.
    With `strict`, invalid coordinates raise DataQualityError and the table is left unchanged.
    """
    raw_locations = scan_run(spark, lake.locations, LOCATION_FILE, run_date, source)
    report_violations(
        store(
            coordinate_violations(raw_locations),
            lake.quarantine("coordinates", run_date),
        ),
        strict,
    )
    return materialize(typed_locations(raw_locations), lake, "bronze", "locations")
