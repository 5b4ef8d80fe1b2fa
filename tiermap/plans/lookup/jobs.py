"""Standalone ratings and details jobs. Failed lookups are quarantined and never fail the job."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermap.config import DEFAULT_RULES, LOCATIONS_SOURCE, RATINGS_SOURCE, Rules
from tiermap.functions.dates import run_date_or_today
from tiermap.plans.directory.locations import typed_locations
from tiermap.plans.lookup import enrich
from tiermap.schemas import LOCATION_FILE, PROVIDER_FILE, RATING_FILE
from tiermap.sources.csv_records import scan_csv
from tiermap.sources.csv_tables import export_csv, land_partition, read_csv, scan_run
from tiermap.sources.datasets import Dataset
from tiermap.sources.files import FileSystem
from tiermap.sources.places import PlacesService
from tiermap.sources.scratch import checkpoint
from tiermap.sources.tables import store

log = logging.getLogger(__name__)


def report_rejects(rejects: DataFrame, path: str) -> int:
    """Overwrite `path` with the failed lookups, log the count per cause and return the total."""
    counts_by_cause = dict(
        sorted(store(rejects, path).groupBy("detail").count().collect())
    )
    if counts_by_cause:
        log.warning("Lookups without a result, kept in %s: %s", path, counts_by_cause)
    return sum(counts_by_cause.values())


def run_ratings_job(
    spark: SparkSession,
    providers_csv: str,
    output_folder: str,
    run_date: str | None,
    service: PlacesService,
    rules: Rules = DEFAULT_RULES,
    single_file: bool = True,
) -> DataFrame:
    """Look up every provider in a CSV file or folder, then write the ratings and read them back.

    The output is `<output_folder>/<run_date>/ratings.csv`, a folder of part files if `single_file` is False.
    """
    run_date = run_date_or_today(run_date)
    run_folder = f"{output_folder}/{run_date}"
    providers = scan_csv(spark, providers_csv, PROVIDER_FILE)
    matches = checkpoint(enrich.search_providers(providers, service, run_date, rules))
    report_rejects(enrich.lookup_rejects(matches), f"{run_folder}/search_rejects")
    export_csv(
        enrich.matches_to_ratings(matches),
        f"{run_folder}/ratings.csv",
        RATING_FILE,
        single_file,
    )
    return read_csv(spark, f"{run_folder}/ratings.csv", RATING_FILE)


def locate_places(
    ratings: DataFrame,
    locations_root: str,
    rejects_folder: str,
    run_date: str,
    service: PlacesService,
) -> None:
    """Fetch details for the places in a run's ratings and overwrite that run's locations partition."""
    places = ratings.select(
        "provider_id", "places_id", F.lit(run_date).alias("run_date")
    )
    enriched = checkpoint(
        enrich.attach_details(places, service.details(places, run_date))
    )
    report_rejects(enrich.detail_rejects(enriched), rejects_folder)
    land_partition(
        enrich.details_to_locations(enriched),
        locations_root,
        LOCATIONS_SOURCE,
        run_date,
    )


def run_details_job(
    spark: SparkSession,
    run_folder: str,
    locations_root: str,
    run_date: str | None,
    service: PlacesService,
    history: Dataset | None = None,
) -> DataFrame:
    """Look up the places in a run folder's `ratings.csv`, then write their locations and read them back.

    The daily run does not write that file. If it is missing, fall back to the run's ratings in `history`.
    """
    run_date = run_date_or_today(run_date)
    if history and not FileSystem(spark, run_folder).exists(
        f"{run_folder}/ratings.csv"
    ):
        log.info(
            "%s has no ratings.csv, so the ratings landed for %s are used",
            run_folder,
            run_date,
        )
        ratings = history.read_run(spark, RATINGS_SOURCE, run_date)
    else:
        ratings = read_csv(spark, f"{run_folder}/ratings.csv", RATING_FILE)
    locate_places(
        ratings, locations_root, f"{run_folder}/detail_rejects", run_date, service
    )
    return typed_locations(
        scan_run(spark, locations_root, LOCATION_FILE, run_date, LOCATIONS_SOURCE)
    )
