"""Queries that run the daily refresh pipeline and its stages over a directory of input tables.

Each query populates a lake from the tables, runs a job on it and returns the job's stored output.
The lake is rooted at `output`, which defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tiermap.operators.runs import current_run_date, run_dates
from tiermap.plans.directory.queries import provider_map
from tiermap.plans.inputs import recorded_service
from tiermap.plans.refresh import daily, export, landing, views
from tiermap.schemas import LOCATION_FILE, TYPED_LOCATION
from tiermap.sources import inbox
from tiermap.sources.csv_tables import land_partitions
from tiermap.sources.lake import Lake
from tiermap.sources.tables import empty_table, read_table


def daily_refresh(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run the full pipeline for the latest snapshot date and return the exported map."""
    lake = Lake.at(spark, output)
    history = read_table(spark, data_dir, "rating_history")
    run_date = landing.prepare_lake(
        lake, read_table(spark, data_dir, "provider_snapshots"), history
    )
    seed = read_table(spark, data_dir, "fallback_providers")
    daily.run_daily_refresh(
        spark, lake, recorded_service(spark, data_dir), run_date, seed=seed
    )
    return export.read_export(spark, lake, run_date)


def snapshot_or_seed(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the provider snapshot for every known run date, falling back to the seed if its file is missing."""
    lake = Lake.at(spark, output)
    snapshots = read_table(spark, data_dir, "provider_snapshots")
    inbox.deliver_snapshots(snapshots, lake)
    runs = snapshots.select("run_date").union(
        read_table(spark, data_dir, "rating_history").select("run_date")
    )
    return inbox.scan_snapshot_or_seed(
        spark, lake, run_dates(runs), read_table(spark, data_dir, "fallback_providers")
    )


def backfill_ratings(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill ratings for every run that has a snapshot and logged searches; return the full history."""
    lake = Lake.at(spark, output)
    landing.import_history(read_table(spark, data_dir, "rating_history"), lake)
    snapshots = read_table(spark, data_dir, "provider_snapshots")
    search_log = read_table(spark, data_dir, "search_responses")
    return landing.backfill_ratings(
        lake, snapshots, search_log, landing.rebuildable_runs(snapshots, search_log)
    )


def backfill_locations(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill ratings, then locations for the backfilled runs with logged details; return all landed locations."""
    lake = Lake.at(spark, output)
    service = recorded_service(spark, data_dir)
    land_partitions(
        read_table(spark, data_dir, "location_snapshots"), lake.locations, LOCATION_FILE
    )
    backfill_ratings(spark, data_dir, output=lake.root)
    backfilled_dates = landing.rebuildable_runs(
        read_table(spark, data_dir, "provider_snapshots"), service.search_log
    )
    return landing.backfill_locations(
        spark, lake, service, set(backfilled_dates) & set(run_dates(service.detail_log))
    )


def load_locations(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Land all location files, load the earliest run, overwrite it with the latest and return the table."""
    lake = Lake.at(spark, output)
    snapshots = read_table(spark, data_dir, "location_snapshots")
    dates = run_dates(snapshots)
    if not dates:
        return empty_table(spark, TYPED_LOCATION)
    land_partitions(snapshots, lake.locations, LOCATION_FILE)
    landing.load_locations(spark, lake, dates[0])
    return landing.load_locations(spark, lake, dates[-1])


def publish_views(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the six views directly over the input tables and return the size of each."""
    lake = Lake.at(spark, output)
    views.expose_tables(spark, lake, data_dir)
    views.publish_views(spark, lake)
    return views.describe_views(spark, lake)


def export_provider_map(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate, materialize and export the map, and return the rows read back from the exported file."""
    lake = Lake.at(spark, output)
    run_date = current_run_date(read_table(spark, data_dir, "provider_snapshots"))
    export.export_map(provider_map(spark, data_dir), lake, run_date)
    return export.read_export(spark, lake, run_date)
