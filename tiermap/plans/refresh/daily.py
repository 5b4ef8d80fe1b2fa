"""The end-to-end refresh pipeline for one run date.

Each stage is idempotent and overwrites only its own output for that date. The pipeline stops at the
first failure, and both failed and completed runs can safely be rerun from the start.
"""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermap.config import DEFAULT_RULES, LOCATIONS_SOURCE, RATINGS_SOURCE, Rules
from tiermap.functions.dates import run_date_or_today
from tiermap.plans.directory.model import provider_map
from tiermap.plans.lookup import enrich
from tiermap.plans.lookup.jobs import report_rejects
from tiermap.plans.refresh.digest import condensed_history
from tiermap.plans.refresh.export import export_map, read_export
from tiermap.plans.refresh.landing import land_ratings, load_locations
from tiermap.plans.refresh.views import publish_views
from tiermap.schemas import (
    ENRICHED_PROVIDER,
    LOCATION_FILE,
    PARTITION_KEYS,
    PROVIDER_MAP,
    TYPED_LOCATION,
)
from tiermap.sources.catalog import create_layers, materialize, open_native_table
from tiermap.sources.csv_tables import land_partition
from tiermap.sources.datasets import Dataset, get_ratings_dataset
from tiermap.sources.files import FileSystem
from tiermap.sources.inbox import scan_snapshot_or_seed
from tiermap.sources.lake import Lake
from tiermap.sources.places import PlacesService
from tiermap.sources.scratch import checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Summary of a completed pipeline run."""

    run_date: str
    failed_searches: int
    failed_details: int
    map_rows: int
    export_path: str


def publish_map(
    spark: SparkSession,
    lake: Lake,
    run_date: str,
    *,
    rules: Rules = DEFAULT_RULES,
    minimum_rows: int = 1,
    single_file: bool = True,
) -> int:
    """Publish the views, export the lake's current provider map under `run_date` and return its row count.

    This is the final pipeline stage. It makes no lookups, so it can be rerun after a backfill or with other rules.
    """
    publish_views(spark, lake, rules)
    providers, locations = (
        spark.table(lake.table("bronze", name)) for name in ("providers", "locations")
    )
    current_map = provider_map(
        providers, condensed_history(spark, lake, run_date), locations, rules
    )
    return export_map(current_map, lake, run_date, minimum_rows, single_file)


def run_daily_refresh(
    spark: SparkSession,
    lake: Lake,
    service: PlacesService,
    run_date: str | None = None,
    *,
    seed: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
    minimum_rows: int = 1,
    single_file: bool = True,
) -> RunReport:
    """Look up ratings and details for a date (default today), land them, publish the views and export the map.

    `seed` is the fallback for a missing provider file. A provider whose search fails keeps its previous
    rating but gets no location. A past `run_date` does not give a point-in-time result: it sets the
    lookup date, but the map still uses the latest ratings from the full history.
    """
    run_date = run_date_or_today(run_date)

    log.info("Run %s: looking up ratings", run_date)
    providers = scan_snapshot_or_seed(spark, lake, [run_date], seed)
    matches = checkpoint(enrich.search_providers(providers, service, run_date, rules))
    failed_searches = report_rejects(
        enrich.lookup_rejects(matches), lake.quarantine("search_rejects", run_date)
    )
    land_ratings(enrich.matches_to_ratings(matches), lake, RATINGS_SOURCE, run_date)

    log.info("Run %s: looking up details", run_date)
    with_details = checkpoint(
        enrich.attach_details(
            matches, service.details(matches.select("places_id"), run_date)
        )
    )
    failed_details = report_rejects(
        enrich.detail_rejects(with_details), lake.quarantine("detail_rejects", run_date)
    )
    land_partition(
        enrich.details_to_locations(with_details),
        lake.locations,
        LOCATIONS_SOURCE,
        run_date,
    )
    load_locations(spark, lake, run_date, LOCATIONS_SOURCE, strict)
    enriched = enrich.fill_contacts(with_details).withColumn(
        "run_date", F.lit(run_date)
    )
    materialize(enriched, lake, "bronze", "providers")

    log.info("Run %s: publishing", run_date)
    map_rows = publish_map(
        spark,
        lake,
        run_date,
        rules=rules,
        minimum_rows=minimum_rows,
        single_file=single_file,
    )
    return RunReport(
        run_date, failed_searches, failed_details, map_rows, lake.export(run_date)
    )


def open_lake(spark: SparkSession, lake: Lake, rules: Rules = DEFAULT_RULES) -> None:
    """Re-register the tables and views from earlier runs, for a session without a persistent catalog."""
    create_layers(spark, lake)
    native_tables = {
        ("bronze", "providers"): ENRICHED_PROVIDER,
        ("bronze", "locations"): TYPED_LOCATION,
        ("gold", "provider_map"): PROVIDER_MAP,
    }
    for (layer, name), schema in native_tables.items():
        open_native_table(spark, lake, layer, name, schema)
    publish_views(spark, lake, rules)


def stored_row_counts(spark: SparkSession, lake: Lake, run_date: str) -> DataFrame:
    """Count the rows in each landed partition and in the export for `run_date`, if it exists."""
    datasets = {
        "ratings": get_ratings_dataset(spark, lake),
        "locations": Dataset(lake.locations, LOCATION_FILE),
    }
    artifacts = [
        dataset.read(spark).select(F.lit(name).alias("artifact"), *PARTITION_KEYS)
        for name, dataset in datasets.items()
    ]
    if FileSystem(spark, lake.root).exists(lake.export(run_date)):
        artifacts.append(
            read_export(spark, lake, run_date).select(
                *map(F.lit, ("export", "provider_map", run_date))
            )
        )
    return (
        reduce(DataFrame.union, artifacts)
        .groupBy("artifact", *PARTITION_KEYS)
        .agg(F.expr("count(*) AS row_count"))
    )
