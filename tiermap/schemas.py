"""File and table schemas, declared as ordered mappings from column name to Spark type."""

from collections.abc import Mapping

Schema = Mapping[str, str]


def string_columns(*names: str) -> dict[str, str]:
    """Build a schema in which every column is a string."""
    return dict.fromkeys(names, "string")


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for readers and CREATE TABLE."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


PARTITION_KEYS = string_columns("source", "run_date")

LISTING = string_columns("provider_id", "display_name", "category", "website", "phone")

PROVIDER_FILE = LISTING | string_columns("city")

ENRICHED_PROVIDER = PROVIDER_FILE | {
    "phone_filled": "boolean",
    "website_filled": "boolean",
    "run_date": "string",
}

RATING_FILE = {
    "provider_id": "string",
    "rating": "double",
    "reviews_count": "bigint",
    "rating_source": "string",
    "places_id": "string",
    "fetched_at": "date",
}

ADDRESS = string_columns("formatted_address", "street", "city", "state", "postal_code")

# Coordinates are landed as strings and validated on load, so one bad value cannot fail the whole file.
LOCATION_FILE = (
    string_columns("provider_id", "place_id") | ADDRESS | string_columns("lat", "lon")
)

TYPED_LOCATION = LOCATION_FILE | {"lat": "double", "lon": "double"} | PARTITION_KEYS

PROVIDER_MAP = LISTING | {
    "rating": "double",
    "reviews_count": "bigint",
    "tier": "string",
    "lat": "double",
    "lon": "double",
    "distance_mi": "double",
    "within_35_miles": "boolean",
}

CALL = {
    "request_id": "bigint",
    "run_date": "string",
    "requested_at": "timestamp",
    "http_status": "int",
    "elapsed_ms": "int",
    "body": "string",
}

TABLES: dict[str, Schema] = {
    "provider_snapshots": PROVIDER_FILE | string_columns("run_date"),
    "fallback_providers": LISTING,
    "rating_history": RATING_FILE | PARTITION_KEYS,
    "location_snapshots": LOCATION_FILE | PARTITION_KEYS,
    "search_responses": string_columns("text_query") | CALL,
    "detail_responses": string_columns("places_id") | CALL,
    "match_labels": {"request_id": "bigint", "is_correct": "boolean"},
    "csv_files": string_columns("file_path", "dataset", "file_text"),
    "market_centers": {
        "center_id": "bigint",
        "center_name": "string",
        "lat": "double",
        "lon": "double",
        "radius_mi": "double",
    },
    "postal_areas": {
        "postal_code": "string",
        "city": "string",
        "population": "bigint",
        "lat": "double",
        "lon": "double",
        "boundary": "array<struct<lon: double, lat: double>>",
    },
}
