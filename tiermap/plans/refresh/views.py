"""Silver and gold views for analysts who query the lake in SQL.

Permanent views must be defined as SQL text, so these reimplement `plans.directory` using the same rules and
constants. The tests verify that each view returns the same rows as its DataFrame counterpart.

Spark repeats file listing and schema inference for every reference to a view in a query. Inputs that are used twice
are therefore referenced once, in a CTE.
"""

from pyspark.sql import DataFrame, SparkSession

from tiermap.config import DEFAULT_RULES, Rules
from tiermap.functions.casts import DECIMAL_PATTERN
from tiermap.functions.geo import EARTH_RADIUS_M, METERS_PER_MILE
from tiermap.plans.directory.recency import RATING_SORT_KEY
from tiermap.plans.refresh.landing import refresh_ratings_table
from tiermap.schemas import LISTING, TABLES, TYPED_LOCATION
from tiermap.sources.catalog import create_layers, live_parquet_query, replace_views
from tiermap.sources.datasets import files_view_name, get_ratings_dataset
from tiermap.sources.lake import Lake
from tiermap.sources.tables import table_path

VIEW_LAYERS = {
    "providers_latest_v": "silver",
    "ratings_latest_v": "silver",
    "locations_v": "silver",
    "provider_geo_v": "silver",
    "provider_directory_tiered_v": "gold",
    "provider_map_v": "gold",
}

# Maps each bronze view created by `expose_tables` to its source table in the data directory.
_EXPOSED = {
    "providers": "provider_snapshots",
    "rating_history": "rating_history",
    "locations": "location_snapshots",
}


def view_name(lake: Lake, view: str) -> str:
    """Return the qualified catalog name of a view in `VIEW_LAYERS`."""
    return lake.table(VIEW_LAYERS[view], view)


def _latest_run_sql(table: str) -> str:
    return f"(WITH runs AS (TABLE {table}) SELECT * FROM runs WHERE run_date = (SELECT max(run_date) FROM runs))"


def _coordinate_sql(column: str) -> str:
    as_double = f"try_cast({column} AS double)"
    is_finite = f"trim(string({column})) RLIKE r'{DECIMAL_PATTERN}' AND abs({as_double}) < double('inf')"
    return f"if({is_finite}, {as_double}, NULL) AS {column}"


def _miles_from_center_sql(rules: Rules) -> str:
    haversine = f"""pow(sin(radians({rules.center_lat}D - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians({rules.center_lat}D))
        * pow(sin(radians({rules.center_lon}D - lon % 360) / 2), 2)"""
    return f"nanvl(asin(sqrt({haversine})), pi() / 2) * {2 * EARTH_RADIUS_M}D / {METERS_PER_MILE}D"


def _tier_sql(rules: Rules) -> str:
    is_gold = (
        f"(rating >= {rules.gold_rating}D AND reviews_count >= {rules.gold_reviews})"
    )
    return f"if({is_gold}, 'Gold', if(NOT {is_gold} AND rating >= {rules.silver_rating}D, 'Silver', 'Bronze'))"


def _skew_join_condition(join_index: int) -> str:
    """Build a join condition that lets AQE split a skewed join key, as in `operators.joins.join_skewed`.

    Consecutive joins need different hashes, or the second would reuse the partitioning of the first.
    """
    same_hash = f"xxhash64(listed.provider_id, {join_index}) = xxhash64(found.provider_id, {join_index})"
    return f"{same_hash} AND listed.provider_id = found.provider_id"


def _join_points_sql(listings_view: str, geo_view: str) -> str:
    """Build a left join from an inner join and an anti join so skewed keys can be split, as in `left_join_many`."""
    return f"""
        WITH listed AS (TABLE {listings_view}), points AS (TABLE {geo_view})
        SELECT listed.*, lat, lon, distance_mi FROM listed JOIN points AS found ON {_skew_join_condition(1)}
        UNION ALL
        SELECT listed.*, NULL, NULL, NULL FROM listed
        ANTI JOIN (SELECT DISTINCT provider_id FROM points) AS found ON {_skew_join_condition(1)}"""


def latest_ratings_query(ratings_table: str) -> str:
    """Build SQL that selects the latest rating for each provider from a table or view."""
    return f"""
        SELECT provider_id, latest.rating, latest.reviews_count, latest.rating_source, latest.fetched_at
        FROM (
            SELECT provider_id, min({RATING_SORT_KEY}) AS latest
            FROM (SELECT * EXCEPT (rating), nanvl(rating, NULL) AS rating FROM {ratings_table})
            GROUP BY provider_id
        )"""


def view_definitions(lake: Lake, rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """Return the SQL for each view, built on the bronze `providers`, `all_ratings_v` and `locations`."""
    providers, ratings, locations = (
        lake.table("bronze", name)
        for name in ("providers", "all_ratings_v", "locations")
    )
    location_columns = [
        (
            _coordinate_sql(name)
            if dtype == "double"
            else f"nullif(string({name}), '') AS {name}"
        )
        for name, dtype in TYPED_LOCATION.items()
    ]
    listings = view_name(lake, "providers_latest_v")
    latest_ratings = view_name(lake, "ratings_latest_v")
    return {
        "providers_latest_v": f"SELECT {', '.join(LISTING)} FROM {_latest_run_sql(providers)}",
        "ratings_latest_v": latest_ratings_query(ratings),
        "locations_v": f"SELECT {', '.join(location_columns)} FROM {_latest_run_sql(locations)}",
        "provider_geo_v": f"""
            SELECT provider_id, lat, lon, {_miles_from_center_sql(rules)} AS distance_mi
            FROM (SELECT provider_id, {_coordinate_sql("lat")}, {_coordinate_sql("lon")} FROM {_latest_run_sql(locations)})
            WHERE abs(lat) <= 90 AND lon IS NOT NULL""",
        "provider_directory_tiered_v": f"""
            SELECT listed.*, rating, reviews_count, {_tier_sql(rules)} AS tier
            FROM {listings} AS listed LEFT JOIN {latest_ratings} AS found ON {_skew_join_condition(2)}""",
        "provider_map_v": f"""
            SELECT listed.* EXCEPT (lat, lon, distance_mi), rating, reviews_count, {_tier_sql(rules)} AS tier,
                lat, lon, distance_mi, (distance_mi <= {rules.radius_mi}D) IS TRUE AS within_35_miles
            FROM ({_join_points_sql(listings, view_name(lake, "provider_geo_v"))}) AS listed
            LEFT JOIN {latest_ratings} AS found ON {_skew_join_condition(2)}""",
    }


def expose_tables(spark: SparkSession, lake: Lake, data_dir: str) -> None:
    """Create bronze views over the providers, rating history and locations in `data_dir`, without copying data."""
    create_layers(spark, lake, ["bronze"])
    for name, source_table in _EXPOSED.items():
        query = live_parquet_query(
            spark, table_path(data_dir, source_table), TABLES[source_table]
        )
        replace_views(spark, {lake.table("bronze", name): query})


def _all_ratings_sql(spark: SparkSession, lake: Lake) -> str:
    """Build SQL for the landed ratings, plus any bronze `rating_history` partitions that have no landed rows."""
    landed_query = f"SELECT * FROM {files_view_name(lake.table('bronze', 'ratings'))}"
    history_view = lake.table("bronze", "rating_history")
    if not spark.catalog.tableExists(history_view):
        return landed_query
    return f"""
        WITH landed AS ({landed_query})
        SELECT * FROM landed
        UNION ALL
        SELECT {", ".join(TABLES["rating_history"])} FROM {history_view}
        ANTI JOIN (SELECT DISTINCT source, run_date FROM landed) USING (source, run_date)"""


def publish_views(
    spark: SparkSession, lake: Lake, rules: Rules = DEFAULT_RULES
) -> None:
    """Create any missing layer databases, then create or replace the six views.

    The views list the landed rating files on every query, so all sessions see new files without a refresh.
    """
    refresh_ratings_table(spark, lake)
    get_ratings_dataset(spark, lake).publish_files_view(
        spark, lake.table("bronze", "ratings")
    )
    replace_views(
        spark, {lake.table("bronze", "all_ratings_v"): _all_ratings_sql(spark, lake)}
    )
    replace_views(
        spark,
        {
            view_name(lake, view): query
            for view, query in view_definitions(lake, rules).items()
        },
    )


def describe_views(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the row count and distinct provider count for each view."""
    count_queries = (
        f"""SELECT '{view}' AS view_name, '{layer}' AS layer, count(*) AS row_count,
            count(DISTINCT if(provider_id = '', NULL, provider_id)) AS provider_count
        FROM {view_name(lake, view)}""" for view, layer in VIEW_LAYERS.items()
    )
    return spark.sql(" UNION ALL ".join(count_queries))
