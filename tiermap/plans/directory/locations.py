"""Parse and validate raw location records to produce map coordinates."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.config import DEFAULT_RULES, Rules
from tiermap.errors import DataQualityError
from tiermap.functions.geo import (
    parse_coordinate,
    is_valid_point,
    meters_from_center,
    meters_to_miles,
)
from tiermap.schemas import TYPED_LOCATION

log = logging.getLogger(__name__)


def with_numeric_coordinates(locations_df: DataFrame) -> DataFrame:
    """Parse `lat` and `lon` as doubles, setting unparseable values to null. Ranges are not validated."""
    return locations_df.withColumns(
        {name: parse_coordinate(F.col(name)) for name in ("lat", "lon")}
    )


def typed_locations(locations_df: DataFrame) -> DataFrame:
    """Cast the eleven location columns to a fixed schema: coordinates as doubles, the rest as strings.

    Empty strings become null.
    """
    string_exprs = [
        f"nullif(CAST({name} AS string), '') AS {name}" for name in TYPED_LOCATION
    ]
    return with_numeric_coordinates(locations_df.selectExpr(*string_exprs))


def filter_located(locations_df: DataFrame) -> DataFrame:
    """Return the rows with valid coordinates, with `lat` and `lon` parsed as doubles."""
    return with_numeric_coordinates(locations_df).filter(
        is_valid_point(F.col("lat"), F.col("lon"))
    )


def with_distance(points_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `distance_mi`, the distance from the centre of the home market."""
    return points_df.withColumn(
        "distance_mi",
        meters_to_miles(meters_from_center(F.col("lat"), F.col("lon"), rules)),
    )


def provider_geo(locations_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the provider id, coordinates and distance from the centre for each row with valid coordinates."""
    return with_distance(
        filter_located(locations_df).select("provider_id", "lat", "lon"), rules
    )


def coordinate_violations(locations_df: DataFrame) -> DataFrame:
    """Return the rows rejected by `filter_located`, with their original values and a `reason` column."""
    parsed_df = locations_df.withColumns(
        {
            "_lat": parse_coordinate(F.col("lat")),
            "_lon": parse_coordinate(F.col("lon")),
            "_has_lat": F.expr("coalesce(trim(string(lat)), '') != ''"),
            "_has_lon": F.expr("coalesce(trim(string(lon)), '') != ''"),
        }
    )
    reason_sql = """CASE
        WHEN (_has_lat AND _lat IS NULL) OR (_has_lon AND _lon IS NULL) THEN 'unreadable'
        WHEN NOT (_has_lat OR _has_lon) THEN 'missing'
        WHEN NOT (_has_lat AND _has_lon) THEN 'partial'
        WHEN abs(_lat) > 90 THEN if(abs(_lon) <= 90, 'swapped', 'out_of_range')
    END AS reason"""
    return parsed_df.selectExpr(*locations_df.columns, reason_sql).filter(
        "reason IS NOT NULL"
    )


def report_violations(violations_df: DataFrame, strict: bool = False) -> dict[str, int]:
    """Log and return the number of violations by reason.

    With `strict`, raise DataQualityError if a coordinate is present but invalid. Missing coordinates are
    a normal lookup outcome and never raise.
    """
    counts = dict(sorted(violations_df.groupBy("reason").count().collect()))
    if strict and counts.keys() - {"missing", "partial"}:
        raise DataQualityError(f"Locations with invalid coordinates: {counts}")
    if counts:
        log.warning("Locations without a usable point: %s", counts)
    return counts
