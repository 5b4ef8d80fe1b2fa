"""Publish the providers, locations and map as of a given date, such as the last known good run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.config import DEFAULT_RULES, Rules
from tiermap.operators.runs import newest_run, filter_by_run_date
from tiermap.plans.directory.locations import typed_locations
from tiermap.plans.directory.model import provider_map
from tiermap.schemas import ENRICHED_PROVIDER
from tiermap.sources.catalog import materialize
from tiermap.sources.lake import Lake

# Maps each table in a release to its layer.
SERVED_TABLES = {"providers": "bronze", "locations": "bronze", "provider_map": "gold"}


def with_enrichment_defaults(providers: DataFrame) -> DataFrame:
    """Conform unenriched providers to the serving table's schema, with the contact enrichment flags set to false."""
    flags = dict.fromkeys(("phone_filled", "website_filled"), F.lit(False))
    return providers.withColumns(flags).select(*ENRICHED_PROVIDER)


def release_as_of(
    snapshots: DataFrame,
    rating_history: DataFrame,
    locations: DataFrame,
    run_date: str,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Build the `SERVED_TABLES` as of `run_date`: its snapshot, the latest locations and the point-in-time map."""
    as_of_filter = F.col("run_date") <= run_date
    providers = filter_by_run_date(snapshots, run_date)
    latest_locations = newest_run(locations.filter(as_of_filter))
    return {
        "providers": with_enrichment_defaults(providers),
        "locations": typed_locations(latest_locations),
        "provider_map": provider_map(
            providers, rating_history.filter(as_of_filter), latest_locations, rules
        ),
    }


def serve(release: Mapping[str, DataFrame], lake: Lake) -> None:
    """Replace each table in a release atomically. Errors propagate and leave the failed table unchanged."""
    for name, df in release.items():
        materialize(df, lake, SERVED_TABLES[name], name)
