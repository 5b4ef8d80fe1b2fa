"""CLI command handlers. Each takes a SparkSession and the parsed arguments.

A handler's docstring is used as the command's help text.
"""

import inspect
import json
import os
from argparse import Namespace
from dataclasses import asdict
from importlib import import_module

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tiermap.operators.runs import filter_by_run_date
from tiermap.plans.directory import incremental, versions
from tiermap.plans.inputs import current_locations, current_providers, recorded_service
from tiermap.plans.lookup.jobs import run_details_job, run_ratings_job
from tiermap.plans.quality import archives
from tiermap.plans.refresh import daily, landing
from tiermap.plans.upkeep import releases
from tiermap.plans.upkeep.migration import migrate_table
from tiermap.plans.upkeep.purge import purge_delisted
from tiermap.plans.upkeep.rebuild import ARCHIVE_FOLDERS, rebuild_lake
from tiermap.registry import named_queries
from tiermap.schemas import LOCATION_FILE, PROVIDER_FILE, RATING_FILE
from tiermap.sources.csv_records import read_records, scan_csv
from tiermap.sources.csv_tables import scan_inferred
from tiermap.sources.datasets import Dataset, get_ratings_dataset
from tiermap.sources.files import FileSystem
from tiermap.sources.lake import Lake
from tiermap.sources.places import CallLimits, LiveService, PlacesService
from tiermap.sources.tables import read_table
from tiermap.streaming.lookups import LookupHealth, ResponseIngest, SearchDetails
from tiermap.streaming.ratings import LatestRatings, ProviderMap, TierAlerts

ACCESS_KEY_ENV_VAR = "PLACES_ACCESS_KEY"

STREAMS = {
    "latest_ratings": LatestRatings,
    "provider_map": ProviderMap,
    "tier_alerts": TierAlerts,
    "response_ingest": ResponseIngest,
    "lookup_health": LookupHealth,
    "search_details": SearchDetails,
}

# Maps each incrementally updated table to the source table that its runs are read from.
MERGED_TABLES = {
    "latest_ratings": "rating_history",
    "known_locations": "location_snapshots",
    "provider_versions": "provider_snapshots",
}


def _build_lake(args: Namespace) -> Lake:
    return Lake(args.lake, args.name)


def _build_places_service(
    spark: SparkSession, args: Namespace, responses_dir: str
) -> PlacesService:
    if args.logs:
        return recorded_service(spark, args.logs)
    module = import_module(args.fetchers)
    cloudpickle.register_pickle_by_value(module)
    fetchers = module.fetch_search, getattr(module, "fetch_details", None)
    limits = CallLimits(args.call_tasks, args.calls_per_task)
    return LiveService(
        responses_dir, os.environ.get(ACCESS_KEY_ENV_VAR), *fetchers, limits
    )


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show()


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline for one date: look up, ingest, publish and export."""
    lake = _build_lake(args)
    report = daily.run_daily_refresh(
        spark,
        lake,
        _build_places_service(spark, args, lake.responses),
        args.run_date,
        seed=scan_csv(spark, args.seed, PROVIDER_FILE) if args.seed else None,
        rules=args.rules,
        strict=args.strict,
        minimum_rows=args.min_rows,
        single_file=not args.parts,
    )
    print(json.dumps(asdict(report)))


def import_tables(spark: SparkSession, args: Namespace) -> None:
    """Initialize a lake with the rating history and latest provider snapshot from a data folder."""
    snapshots, history = (
        read_table(spark, args.data, name)
        for name in ("provider_snapshots", "rating_history")
    )
    print(
        json.dumps(
            {"run_date": landing.prepare_lake(_build_lake(args), snapshots, history)}
        )
    )


def ratings(spark: SparkSession, args: Namespace) -> None:
    """Look up the providers in a CSV file and write their ratings for the run date."""
    service = _build_places_service(spark, args, f"{args.output_folder}/responses")
    run_ratings_job(
        spark,
        args.providers_csv,
        args.output_folder,
        args.run_date,
        service,
        args.rules,
        not args.parts,
    )


def details(spark: SparkSession, args: Namespace) -> None:
    """Look up and ingest locations for a run folder's ratings, falling back to the run date's landed ratings."""
    lake = _build_lake(args)
    service = _build_places_service(spark, args, lake.responses)
    run_details_job(
        spark,
        args.run_folder,
        lake.locations,
        args.run_date,
        service,
        get_ratings_dataset(spark, lake),
    )


def load_locations(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the locations table with one run's landed files, e.g. to roll back to the last good run."""
    landing.load_locations(
        spark, _build_lake(args), args.run_date, args.source, args.strict
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill ratings for past runs from the logged search responses."""
    snapshots, search_log = (
        read_table(spark, args.data, name)
        for name in ("provider_snapshots", "search_responses")
    )
    landing.backfill_ratings(
        _build_lake(args), snapshots, search_log, args.run_dates, args.rules
    )


def backfill_locations(spark: SparkSession, args: Namespace) -> None:
    """Backfill locations for past runs from the landed ratings and logged details responses."""
    landing.backfill_locations(
        spark, _build_lake(args), recorded_service(spark, args.data), args.run_dates
    )


def serve(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the providers, locations and map tables from a data folder, as of the given date."""
    names = ("provider_snapshots", "rating_history", "location_snapshots")
    release = releases.release_as_of(
        *(read_table(spark, args.data, name) for name in names),
        args.run_date,
        args.rules,
    )
    if release["providers"].isEmpty():
        raise SystemExit(f"provider_snapshots has no run {args.run_date}")
    releases.serve(release, _build_lake(args))


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Copy a landing table to a new location and format, validate the copy and repoint the table to it."""
    if args.lake:
        landing.refresh_ratings_table(spark, _build_lake(args))
    migrate_table(spark, args.table, args.folder, args.format)


def purge(spark: SparkSession, args: Namespace) -> None:
    """Purge snapshot, rating and location rows for providers absent from both of the last two snapshots."""
    snapshots = Dataset(args.snapshots, PROVIDER_FILE, args.format, ["run_date"])
    related_datasets = {
        "ratings": Dataset(args.ratings, RATING_FILE, args.format),
        "locations": Dataset(args.locations, LOCATION_FILE, args.format),
    }
    _save_or_show(purge_delisted(spark, snapshots, related_datasets), args)


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a lake's tables, views and export from a folder of archived raw files, without any lookup."""
    if (
        len(
            {
                FileSystem(spark, path).qualify(path)
                for path in (args.archive, args.lake)
            }
        )
        == 1
    ):
        raise SystemExit("The lake must be in another folder than the archive")
    records = {
        name: read_records(spark, f"{args.archive}/{subdir}")
        for name, subdir in ARCHIVE_FOLDERS.items()
    }
    run_date = rebuild_lake(
        _build_lake(args), **records, run_date=args.run_date, rules=args.rules
    )
    print(json.dumps({"export_path": _build_lake(args).export(run_date)}))


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the views and export the map from stored data, without any lookups."""
    lake = _build_lake(args)
    daily.open_lake(spark, lake, args.rules)
    row_count = daily.publish_map(
        spark,
        lake,
        args.run_date,
        rules=args.rules,
        minimum_rows=args.min_rows,
        single_file=not args.parts,
    )
    print(
        json.dumps({"map_rows": row_count, "export_path": lake.export(args.run_date)})
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge one run into a table without rereading the history."""
    run_df = filter_by_run_date(
        read_table(spark, args.data, MERGED_TABLES[args.table]), args.run_date
    )
    # A mistyped date yields an empty snapshot, and merging it would close every provider's current version.
    if run_df.isEmpty():
        raise SystemExit(f"{MERGED_TABLES[args.table]} has no run {args.run_date}")
    if args.table == "latest_ratings":
        incremental.merge_ratings(
            incremental.latest_ratings_table(spark, args.folder), run_df
        )
    elif args.table == "known_locations":
        incremental.merge_locations(
            incremental.known_locations_table(spark, args.folder), run_df
        )
    else:
        versions.merge_snapshot(
            versions.version_table(spark, args.folder), run_df, args.run_date
        )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the tables and views of a lake."""
    lake = _build_lake(args)
    if not spark.catalog.databaseExists(lake.database("gold")):
        daily.open_lake(spark, lake, args.rules)
    _save_or_show(spark.sql(args.statement), args)


def scan(spark: SparkSession, args: Namespace) -> None:
    """Read a folder of raw CSV files with a known or inferred schema, or list the inferred column types."""
    if args.kind == "guessed":
        result_df = scan_inferred(spark, args.folder)
    elif args.kind == "ratings":
        result_df = archives.rating_rows(
            read_records(spark, args.folder), Lake.at(spark, args.lake), args.strict
        )
    else:
        readers = {
            "providers": archives.provider_rows,
            "locations": archives.location_rows,
            "schemas": archives.infer_schemas,
        }
        result_df = readers[args.kind](read_records(spark, args.folder))
    _save_or_show(result_df, args)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a trigger interval, or until all available data is processed."""
    job_class = STREAMS[args.job]
    options = {"rules": args.rules} if job_class in (ProviderMap, TierAlerts) else {}
    if job_class is ProviderMap:
        if not args.data:
            raise SystemExit(
                "The provider_map stream needs --data for its directory and locations"
            )
        options |= {
            "providers": current_providers(spark, args.data),
            "locations": current_locations(spark, args.data),
        }
    job_class(spark, args.inbox, args.folder, **options).start(
        args.interval
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    query_func = named_queries()[args.query]
    if args.output and "output" not in inspect.signature(query_func).parameters:
        raise SystemExit(
            f"{args.query} stores nothing itself; use --save to keep its result"
        )
    _save_or_show(
        query_func(
            spark, args.data, **({"output": args.output} if args.output else {})
        ),
        args,
    )
