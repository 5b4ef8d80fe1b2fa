"""Run the lookup jobs and audits on a folder of input tables, replaying its logged API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermap.operators.runs import current_run_date, filter_by_run_date, run_dates
from tiermap.plans.inputs import current_providers, recorded_service
from tiermap.plans.lookup import audit, enrich, jobs, requests, responses
from tiermap.schemas import PROVIDER_FILE, RATING_FILE
from tiermap.sources.csv_tables import write_csv
from tiermap.sources.lake import Lake
from tiermap.sources.places import RecordedService
from tiermap.sources.scratch import create_scratch_folder
from tiermap.sources.tables import read_table, store


def _current_matches(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    snapshots = read_table(spark, data_dir, "provider_snapshots")
    run_date = current_run_date(snapshots)
    search_log = filter_by_run_date(
        read_table(spark, data_dir, "search_responses"), run_date
    )
    return (
        enrich.match_providers(filter_by_run_date(snapshots, run_date), search_log),
        run_date,
    )


def _current_details(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    matches, run_date = _current_matches(spark, data_dir)
    return (
        enrich.attach_details(
            matches,
            filter_by_run_date(
                read_table(spark, data_dir, "detail_responses"), run_date
            ),
        ),
        run_date,
    )


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search text and JSON request for every current provider."""
    return requests.search_requests(current_providers(spark, data_dir))


def search_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the search log into one typed row per candidate place."""
    return responses.search_candidates(read_table(spark, data_dir, "search_responses"))


def top_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top match, or the reason there is none, for each distinct logged search."""
    top_matches = responses.top_match(read_table(spark, data_dir, "search_responses"))
    return top_matches.select(
        "request_id", "outcome", "detail", "places_id", "rating", "reviews_count"
    ).distinct()


def fetch_ratings(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run the ratings job on the current snapshot and return the day's ratings file."""
    snapshots = read_table(spark, data_dir, "provider_snapshots")
    run_date = current_run_date(snapshots)
    scratch = create_scratch_folder(spark, "ratings-job")
    write_csv(
        filter_by_run_date(snapshots, run_date), f"{scratch}/providers", PROVIDER_FILE
    )
    service = RecordedService(read_table(spark, data_dir, "search_responses"))
    return jobs.run_ratings_job(
        spark, f"{scratch}/providers", output or scratch, run_date, service
    )


def fetch_locations(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run the details job on the current run's ratings and return the day's locations partition."""
    matches, run_date = _current_matches(spark, data_dir)
    run_folder = create_scratch_folder(spark, "details-job")
    write_csv(
        enrich.matches_to_ratings(matches), f"{run_folder}/ratings.csv", RATING_FILE
    )
    lake = Lake.at(spark, output)
    return jobs.run_details_job(
        spark, run_folder, lake.locations, run_date, recorded_service(spark, data_dir)
    )


def lookup_rejects(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine and return the current providers whose search failed or had no match."""
    matches, run_date = _current_matches(spark, data_dir)
    return store(
        enrich.lookup_rejects(matches),
        Lake.at(spark, output).quarantine("search_rejects", run_date),
    )


def detail_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched providers that are missing from the map because their details call failed."""
    enriched, _ = _current_details(spark, data_dir)
    return enrich.detail_rejects(enriched)


def fill_contacts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write and return the current providers with missing phones and websites filled from the place details."""
    enriched, run_date = _current_details(spark, data_dir)
    return store(
        enrich.fill_contacts(enriched),
        Lake.at(spark, output).enriched_providers(run_date),
    )


def lookup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the providers with a match, a rating and coordinates, per logged run and category."""
    search_log = read_table(spark, data_dir, "search_responses")
    providers = read_table(spark, data_dir, "provider_snapshots").filter(
        F.col("run_date").isin(run_dates(search_log))
    )
    matches = enrich.match_providers(providers, search_log)
    return enrich.lookup_funnel(
        enrich.attach_details(matches, read_table(spark, data_dir, "detail_responses"))
    )


def match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted match's name similarity and distance, along with the best-scoring candidate."""
    return audit.match_audit(read_table(spark, data_dir, "search_responses"))


def shared_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places matched to multiple providers in the same run."""
    return audit.shared_places(read_table(spark, data_dir, "rating_history"))


def stray_match_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers whose tier is based on a different place than their most frequent match."""
    return audit.stray_match_tiers(read_table(spark, data_dir, "rating_history"))


def lookup_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failed and repeated API calls billed in each run."""
    service = recorded_service(spark, data_dir)
    return audit.lookup_waste(service.search_log, service.detail_log)
