"""Audits of the lookups: the quality of automatically accepted matches and the number of wasted API calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermap.config import DEFAULT_RULES, RATINGS_SOURCE, Rules
from tiermap.functions.geo import is_valid_point, meters_from_center
from tiermap.functions.text import jaccard_similarity, words
from tiermap.functions.tiers import tier
from tiermap.operators.partitioning import partition_by
from tiermap.operators.ranking import first_per_step
from tiermap.plans.directory.recency import RATING_SORT_KEY, nan_ratings_to_null
from tiermap.plans.lookup.responses import SUCCEEDED, explode_candidates


def score_searches(search_log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Score candidates by name similarity, returning one row per call that has a first candidate.

    `top` is the first candidate and `best` the one with the highest `score`, the Jaccard similarity
    of its name to the search text. `distance_km` is the first candidate's distance from the centre.
    """
    tokenized = explode_candidates(
        search_log, keep=("run_date", "text_query")
    ).withColumns(
        {
            "asked": F.array_distinct(words(F.col("text_query"))),
            "named": F.array_distinct(words(F.col("place_name"))),
        }
    )
    # These aggregates are unaffected by duplicate log rows.
    agg_exprs = [
        "min(struct(candidate_no, places_id, score, asked, named, rating, reviews_count, lat, lon)) AS top",
        "min(struct(-score, candidate_no, places_id, score)) AS best",
        "max(candidate_no) > 1 AS has_rivals",
    ]
    lat, lon = F.col("top.lat"), F.col("top.lon")
    return (
        tokenized.withColumn(
            "score", jaccard_similarity(F.col("asked"), F.col("named"))
        )
        .groupBy("request_id", "run_date")
        .agg(*map(F.expr, agg_exprs))
        .filter("top.candidate_no = 1")
        .withColumn(
            "distance_km",
            F.when(
                is_valid_point(lat, lon), meters_from_center(lat, lon, rules) / 1000
            ),
        )
    )


def match_audit(search_log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each accepted match's name similarity and distance, along with the best-scoring candidate."""
    return score_searches(search_log, rules).selectExpr(
        "request_id",
        "top.places_id",
        "top.score AS name_score",
        "best.candidate_no AS best_candidate_no",
        "best.places_id AS best_places_id",
        "best.score AS best_score",
        "distance_km",
        f"distance_km > {rules.search_radius_m / 1000} AS outside_bias",
    )


def shared_places(history: DataFrame) -> DataFrame:
    """Find places matched to multiple providers in one run, which indicates wrong matches or duplicate listings.

    `is_newcomer` flags the first run of each (place, provider) pair, so it sums to the place's distinct
    provider count. This gives both the per-run counts and the overall count in a single pass.
    """
    matches = history.select("places_id", "run_date", "provider_id").dropna()
    deduped = first_per_step(
        matches, ["places_id", "provider_id"], ["run_date"], ["run_date"]
    ).selectExpr(
        "places_id",
        "run_date",
        "lag(run_date) OVER (PARTITION BY places_id, provider_id ORDER BY run_date) IS NULL AS is_newcomer",
    )
    agg_exprs = [
        "count_if(providers > 1) AS shared_runs",
        "max(providers) AS peak_providers",
        "min_by(run_date, struct(-providers, run_date)) AS peak_run_date",
        "sum(newcomers) AS provider_count",
    ]
    return (
        partition_by(deduped, ["places_id", "run_date"], matches.count())
        .groupBy("places_id", "run_date")
        .agg(
            F.expr("count(*) AS providers"),
            F.expr("count_if(is_newcomer) AS newcomers"),
        )
        .filter("providers > 1 OR newcomers > 0")
        .groupBy("places_id")
        .agg(*map(F.expr, agg_exprs))
        .filter("shared_runs > 0")
    )


def stray_match_tiers(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find providers whose latest lookup rating comes from a different place than most of their ratings.

    The search probably matched the wrong business, so the map shows that business's `tier`.
    `usual_tier` is computed from the latest rating of the most frequently matched place.
    """
    matches = history.filter(
        (F.col("source") == RATINGS_SOURCE)
        & F.expr("provider_id IS NOT NULL AND places_id != ''")
    )
    place_aggs = [f"min({RATING_SORT_KEY}) AS standing", "count(*) AS ratings"]
    provider_aggs = [
        "min(struct(standing, -ratings, places_id)) AS latest",
        "min(struct(-ratings, places_id, standing)) AS usual",
        "max(ratings) / sum(ratings) AS usual_share",
    ]

    def compute_tier(place_col: str) -> Column:
        rating = F.col(f"{place_col}.standing.rating")
        reviews = F.col(f"{place_col}.standing.reviews_count")
        return tier(
            rating, reviews, rules.gold_rating, rules.gold_reviews, rules.silver_rating
        )

    return (
        nan_ratings_to_null(matches)
        .groupBy("provider_id", "places_id")
        .agg(*map(F.expr, place_aggs))
        .groupBy("provider_id")
        .agg(*map(F.expr, provider_aggs))
        .filter("usual_share > 0.5 AND latest.places_id != usual.places_id")
        .select(
            "provider_id",
            "latest.places_id",
            compute_tier("latest").alias("tier"),
            F.col("usual.places_id").alias("usual_places_id"),
            compute_tier("usual").alias("usual_tier"),
            "usual_share",
        )
    )


def lookup_waste(search_log: DataFrame, detail_log: DataFrame) -> DataFrame:
    """Count billed API calls per service and run, including failed calls and repeats of an earlier lookup.

    Only the latest call of a lookup is used, so `spoiled_lookups` counts the lookups where a failed
    repeat superseded a successful response that had already been billed.
    """
    call_cols = [
        "run_date",
        "request_id",
        "requested_at",
        f"({SUCCEEDED}) IS TRUE AS succeeded",
    ]
    searches = search_log.selectExpr(
        "'search' AS service", "text_query AS looked_up", *call_cols
    )
    lookup_aggs = [
        "count(*) AS calls",
        "count_if(succeeded) AS successes",
        "max_by(succeeded, struct(requested_at, request_id)) AS last_succeeded",
    ]
    run_aggs = [
        "sum(calls) AS call_count",
        "count(*) AS lookup_count",
        "sum(calls - 1) AS repeated_calls",
        "sum(calls - successes) AS failed_calls",
        "count_if(successes > 0 AND NOT last_succeeded) AS spoiled_lookups",
    ]
    return (
        searches.union(detail_log.selectExpr("'details'", "places_id", *call_cols))
        .distinct()
        .groupBy("service", "run_date", "looked_up")
        .agg(*map(F.expr, lookup_aggs))
        .groupBy("service", "run_date")
        .agg(*map(F.expr, run_aggs))
    )
