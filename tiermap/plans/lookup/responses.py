"""Parse logged API responses. Error statuses and malformed bodies never fail a query."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.functions.documents import (
    json_array,
    json_integer,
    json_is_present,
    json_key_count,
    json_number,
    json_string,
    parse_json_document,
)
from tiermap.operators.ranking import first_per_key
from tiermap.schemas import ADDRESS

SUCCEEDED = "http_status BETWEEN 200 AND 299"

_DETAIL_TEXT_FIELDS = (*ADDRESS, "phone", "website")

_NO_PLACE_MESSAGE = "'no place was found'"

_CALL_ERROR_SQL = f"""CASE
    WHEN http_status IS NULL THEN 'no status: the call timed out or broke off'
    WHEN NOT {SUCCEEDED} THEN 'HTTP status ' || http_status
    WHEN document IS NULL THEN 'the body is missing or not JSON'
    WHEN {json_key_count("document")} IS NULL THEN 'the body is not a JSON object'
END"""


def parse_response(calls: DataFrame) -> DataFrame:
    """Add `document`, the parsed response body. It is null for failed calls, regardless of their body."""
    return calls.withColumn(
        "document", F.expr(f"if({SUCCEEDED}, {parse_json_document('body')}, NULL)")
    )


def latest_calls(calls: DataFrame, key: str) -> DataFrame:
    """Return the latest call per run and key, even if it failed and an earlier one succeeded."""
    latest = first_per_key(
        calls, ["run_date", key], [F.desc("requested_at"), F.desc("request_id")]
    )
    return latest.drop("requested_at", "request_id")


def top_match(searches: DataFrame) -> DataFrame:
    """Classify each search by its first candidate, with no fallback to later candidates.

    Adds `outcome` ('matched', 'no_match' or 'error'). Matched calls get the candidate's `places_id`,
    `rating` and `reviews_count`; all other calls get the cause in `detail`.
    """
    top_path = "$.places[0]"

    def has_path(path: str) -> str:
        return json_is_present("document", path)

    # A valid id implies the expected JSON structure, so most calls skip these checks.
    schema_error_sql = f"""coalesce({_CALL_ERROR_SQL}, CASE
        WHEN {has_path("$.places")} AND {json_array("document", "$.places")} IS NULL THEN 'places is not an array'
        WHEN NOT {has_path(top_path)} OR {json_key_count("document", top_path)} = 0 THEN {_NO_PLACE_MESSAGE}
        WHEN {json_key_count("document", top_path)} IS NULL THEN 'the first candidate is not an object'
        WHEN {has_path(f"{top_path}.id")} THEN 'the id is not a string'
    END)"""
    detail_sql = f"""coalesce(if(_id IS NULL, {schema_error_sql}, NULL), CASE
        WHEN _rating IS NULL AND {has_path(f"{top_path}.rating")} THEN 'the rating is not a number'
        WHEN _count IS NULL AND {has_path(f"{top_path}.userRatingCount")} THEN 'the review count is not an integer'
    END)"""
    return (
        parse_response(searches)
        .selectExpr(
            "*",
            f"{json_string('document', f'{top_path}.id')} AS _id",
            f"{json_number('document', f'{top_path}.rating')} AS _rating",
            f"{json_integer('document', f'{top_path}.userRatingCount')} AS _count",
        )
        .withColumn("detail", F.expr(detail_sql))
        .selectExpr(
            *searches.columns,
            f"if(detail IS NULL, 'matched', if(detail = {_NO_PLACE_MESSAGE}, 'no_match', 'error')) AS outcome",
            "detail",
            "if(detail IS NULL, _id, NULL) AS places_id",
            "if(detail IS NULL, _rating, NULL) AS rating",
            "if(detail IS NULL, _count, NULL) AS reviews_count",
        )
    )


def explode_candidates(searches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Explode each log row into one typed row per candidate place, passing through the `keep` columns.

    A field of the wrong type becomes null without affecting the others. Empty and null candidates
    are dropped but still count towards `candidate_no`.
    """
    fields = {
        "places_id": json_string("place", "$.id"),
        "place_name": json_string("place", "$.displayName.text"),
        "rating": json_number("place", "$.rating"),
        "reviews_count": json_integer("place", "$.userRatingCount"),
        "lat": json_number("place", "$.location.latitude"),
        "lon": json_number("place", "$.location.longitude"),
    }
    call_cols = ["request_id", *keep]
    return (
        parse_response(
            searches.select(*call_cols, "http_status", "body").filter(SUCCEEDED)
        )
        .selectExpr(
            *call_cols,
            f"posexplode({json_array('document', '$.places')}) AS (position, place)",
        )
        .filter(f"{json_is_present('place', '$.id')} OR {json_key_count('place')} > 0")
        .selectExpr(
            *call_cols,
            "position + 1 AS candidate_no",
            *(f"{expr} AS {name}" for name, expr in fields.items()),
        )
    )


def search_candidates(searches: DataFrame) -> DataFrame:
    """Return the distinct candidates of each call. Deduplicates after parsing to avoid shuffling response bodies."""
    return explode_candidates(searches).distinct()


def place_details(calls: DataFrame) -> DataFrame:
    """Add either `details` (address, contacts and coordinates) or a `details_problem` to each details call."""
    fields = {
        name: json_string("document", f"$.{name}") for name in _DETAIL_TEXT_FIELDS
    } | {
        "lat": json_number("document", "$.location.latitude"),
        "lon": json_number("document", "$.location.longitude"),
    }
    error_sql = f"coalesce({_CALL_ERROR_SQL}, if({json_key_count('document')} = 0, 'the body is an empty object', NULL))"
    text_fields_sql = ", ".join(
        f"nullif(_{name}, '') AS {name}" for name in _DETAIL_TEXT_FIELDS
    )
    details_sql = f"if(details_problem IS NULL, struct({text_fields_sql}, _lat AS lat, _lon AS lon), NULL)"
    return (
        parse_response(calls)
        .selectExpr("*", *(f"{expr} AS _{name}" for name, expr in fields.items()))
        .selectExpr(
            "*", f"if(_formatted_address IS NULL, {error_sql}, NULL) AS details_problem"
        )
        .selectExpr(*calls.columns, f"{details_sql} AS details", "details_problem")
    )
