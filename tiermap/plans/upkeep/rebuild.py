"""Rebuild a lake from archived raw files, without API lookups."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.config import DEFAULT_RULES, Rules
from tiermap.functions.dates import run_date_or_today
from tiermap.operators.runs import current_run_date, filter_by_run_date
from tiermap.plans.directory.locations import (
    coordinate_violations,
    report_violations,
    typed_locations,
)
from tiermap.plans.quality import archives
from tiermap.plans.refresh.daily import publish_map
from tiermap.plans.refresh.landing import import_history
from tiermap.plans.upkeep.releases import serve, with_enrichment_defaults
from tiermap.schemas import TYPED_LOCATION
from tiermap.sources.lake import Lake
from tiermap.sources.scratch import materialize_scratch_table
from tiermap.sources.tables import store

log = logging.getLogger(__name__)

# Relative path of each dataset within an archive.
ARCHIVE_FOLDERS = {
    "providers": "data/bronze",
    "ratings": "bronze/ratings",
    "locations": "bronze/locations",
}


def _parse_locations(records: DataFrame, lake: Lake, run_date: str) -> DataFrame:
    """Parse a run's location records into typed rows by column position. Report and quarantine invalid data."""
    run_records = records.filter(
        F.col("file_path").contains(f"/run_date={run_date}/")
        & F.col("record").isNotNull()
    )
    is_well_formed = F.size("fields") == len(TYPED_LOCATION)
    quarantine_path = lake.quarantine("location_records", run_date)
    if malformed_count := store(
        run_records.filter(~is_well_formed).select("file_path", "record"),
        quarantine_path,
    ).count():
        log.warning(
            "%d malformed location records, kept in %s",
            malformed_count,
            quarantine_path,
        )

    columns = (
        F.get("fields", position).alias(name)
        for position, name in enumerate(TYPED_LOCATION)
    )
    raw_locations = materialize_scratch_table(
        run_records.filter(is_well_formed).select(*columns), "locations"
    )
    report_violations(
        store(
            coordinate_violations(raw_locations),
            lake.quarantine("coordinates", run_date),
        )
    )
    return typed_locations(raw_locations)


def rebuild_lake(
    lake: Lake,
    providers: DataFrame,
    ratings: DataFrame,
    locations: DataFrame,
    run_date: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> str:
    """Load archived CSV records into a lake, publish its views and export its map. Return the map's run date.

    Providers and locations are loaded for `run_date`, which defaults to the latest run with providers. Ratings are
    loaded for all runs. Malformed records do not fail the job, but an empty map raises DataQualityError before export.
    """
    snapshots = materialize_scratch_table(
        archives.provider_rows(providers), "providers"
    )
    run_date = run_date_or_today(run_date) if run_date else current_run_date(snapshots)
    import_history(archives.rating_rows(ratings, lake), lake)
    current_providers = with_enrichment_defaults(
        filter_by_run_date(snapshots, run_date)
    )
    serve(
        {
            "providers": current_providers,
            "locations": _parse_locations(locations, lake, run_date),
        },
        lake,
    )
    publish_map(providers.sparkSession, lake, run_date, rules=rules)
    return run_date
