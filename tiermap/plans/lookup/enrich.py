"""Join providers to their API responses and derive the output tables.

`match_providers` and `attach_details` return exactly one row per provider row; the other functions
are views of their result. Each log is parsed and deduplicated to one narrow row per join key first,
so response bodies are never shuffled and a search text shared by a chain does not fan out the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.config import DEFAULT_RULES, RATING_LABEL, Rules
from tiermap.functions.text import default_if_empty, empty_as_null
from tiermap.operators.joins import join_skewed
from tiermap.plans.lookup.requests import search_requests, with_search_text
from tiermap.plans.lookup.responses import latest_calls, place_details, top_match
from tiermap.schemas import ADDRESS, PROVIDER_FILE
from tiermap.sources.places import PlacesService

_CALL_KEYS = ("run_date", "requested_at", "request_id")


def lookup(requests: DataFrame, service: PlacesService, run_date: str) -> DataFrame:
    """Add the raw `http_status` and `body` to each search request; both are null if there was no response."""
    calls = service.search(requests, run_date).select(
        *_CALL_KEYS, "text_query", "http_status", "body"
    )
    responses = latest_calls(calls, "text_query").drop("run_date")
    return join_skewed(requests, responses, ["text_query"], "left").select(
        *requests.columns, "http_status", "body"
    )


def match_providers(
    providers: DataFrame, search_log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the `top_match` columns to provider rows, joining on `run_date` and search text."""
    top_matches = top_match(search_log).selectExpr(
        *_CALL_KEYS,
        "text_query",
        "outcome",
        "detail",
        "nullif(places_id, '') AS places_id",
        "rating",
        "reviews_count",
    )
    responses = latest_calls(top_matches, "text_query")
    return join_skewed(
        with_search_text(providers, rules),
        responses,
        ["run_date", "text_query"],
        "left",
    ).withColumns(
        {
            "outcome": F.expr("coalesce(outcome, 'error')"),
            "detail": F.expr("if(outcome IS NULL, 'no response', detail)"),
        }
    )


def search_providers(
    providers: DataFrame,
    service: PlacesService,
    run_date: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Search for one run's providers and match them to the responses."""
    search_log = service.search(search_requests(providers, rules), run_date)
    return match_providers(
        providers.select(*PROVIDER_FILE, F.lit(run_date).alias("run_date")),
        search_log,
        rules,
    )


def matches_to_ratings(matches: DataFrame, label: str = RATING_LABEL) -> DataFrame:
    """Convert matched rows to the ratings file schema, with the run date as `fetched_at`. Zeros are preserved."""
    return matches.filter("outcome = 'matched'").select(
        empty_as_null(F.col("provider_id")).alias("provider_id"),
        "rating",
        "reviews_count",
        F.lit(label).alias("rating_source"),
        "places_id",
        F.to_date("run_date").alias("fetched_at"),
    )


def lookup_rejects(matches: DataFrame) -> DataFrame:
    """Return unmatched rows with a `reason` of 'no_match' or 'error' and the cause in `detail`."""
    failed = matches.filter("outcome != 'matched'")
    return failed.selectExpr(
        "provider_id", "display_name", "outcome AS reason", "detail"
    )


def attach_details(matches: DataFrame, detail_log: DataFrame) -> DataFrame:
    """Add the `place_details` columns, joining on `run_date` and `places_id`. Both are null for a null id."""
    parsed = place_details(detail_log).select(
        *_CALL_KEYS, "places_id", "details", "details_problem"
    )
    error_sql = "if(places_id IS NOT NULL AND details IS NULL, coalesce(details_problem, 'no response'), NULL)"
    joined = join_skewed(
        matches, latest_calls(parsed, "places_id"), ["run_date", "places_id"], "left"
    )
    return joined.withColumn("details_problem", F.expr(error_sql))


def details_to_locations(enriched: DataFrame) -> DataFrame:
    """Convert rows that have place details to the locations file schema."""
    fields = [f"details.{name}" for name in (*ADDRESS, "lat", "lon")]
    return enriched.filter("details IS NOT NULL").selectExpr(
        "provider_id", "places_id AS place_id", *fields
    )


def detail_rejects(enriched: DataFrame) -> DataFrame:
    """Return rows whose details lookup failed, with the cause in `detail`."""
    failed = enriched.filter("details_problem IS NOT NULL")
    return failed.selectExpr("provider_id", "places_id", "details_problem AS detail")


def fill_contacts(enriched: DataFrame) -> DataFrame:
    """Fill null or empty contact fields from the place details. Existing values are kept, even if invalid."""
    contact_cols = {}
    for name in ("phone", "website"):
        contact_cols[name] = default_if_empty(F.col(name), F.col(f"details.{name}"))
        contact_cols[f"{name}_filled"] = F.expr(
            f"coalesce({name}, '') = '' AND details.{name} IS NOT NULL"
        )
    return enriched.withColumns(contact_cols).select(
        *PROVIDER_FILE, "phone_filled", "website_filled"
    )


def lookup_funnel(enriched: DataFrame) -> DataFrame:
    """Count the provider rows with a match, a rating and coordinates, per run and category."""
    agg_exprs = [
        "count(*) AS provider_rows",
        "count_if(outcome = 'matched') AS matched_rows",
        "count_if(outcome = 'no_match') AS no_match_rows",
        "count_if(outcome = 'error') AS error_rows",
        "count(rating) AS rated_rows",
        "count(details.lat, details.lon) AS located_rows",
    ]
    return enriched.groupBy("run_date", "category").agg(*map(F.expr, agg_exprs))
