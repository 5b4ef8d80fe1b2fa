"""Repair the coordinates of locations that would otherwise be missing from the map."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermap.functions.geo import is_valid_point
from tiermap.operators.joins import join_skewed
from tiermap.operators.ranking import first_per_key
from tiermap.plans.directory.locations import coordinate_violations, filter_located

# Human-readable degrees: '44,97', '-93.26°' or '93.26 W'. A sign and a hemisphere are mutually exclusive.
_NUMBER = r"\d+(?:[.,]\d+)?"
_DEGREES_PATTERN = r"\A\s*(?:[+-]?{number}\s*°?|{number}\s*°?\s*[{hemispheres}])\s*\z"


def _parse_degrees(text: Column, positive: str, negative: str) -> Column:
    """Parse degrees with an optional decimal comma, degree sign or hemisphere letter. Return null for other text."""
    is_parseable = text.rlike(
        _DEGREES_PATTERN.format(number=_NUMBER, hemispheres=positive + negative)
    )
    magnitude = F.translate(F.regexp_extract(text, _NUMBER, 0), ",", ".").try_cast(
        "double"
    )
    return F.when(
        is_parseable,
        F.when(text.rlike(f"[-{negative}]"), -magnitude).otherwise(magnitude),
    )


def _repair_candidate(method: str, lat_column: str, lon_column: str) -> Column:
    """Build a (method, lat, lon) struct from two coordinate columns, or null if the coordinates are invalid."""
    candidate = F.struct(
        F.lit(method).alias("method"),
        F.col(lat_column).alias("lat"),
        F.col(lon_column).alias("lon"),
    )
    return F.when(is_valid_point(F.col(lat_column), F.col(lon_column)), candidate)


def _latest_place_points(all_runs: DataFrame) -> DataFrame:
    """Return each place's latest valid coordinates, excluding (0, 0), which services use to mean "unknown"."""
    located = filter_located(all_runs.filter("place_id != ''")).filter(
        "lat != 0 OR lon != 0"
    )
    latest = first_per_key(located, ["place_id"], [F.desc("run_date"), "lat", "lon"])
    return latest.selectExpr("place_id", "lat AS place_lat", "lon AS place_lon")


def repair_locations(
    locations: DataFrame, all_runs: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return each location without usable coordinates, with its `reason` and the first successful repair `method`.

    * 'reread': the coordinates are parsed from a human-readable format;
    * 'unswapped': swapped latitude and longitude are corrected;
    * 'same_place': the coordinates come from another row of `all_runs` with the same place id;
    * 'postal_area': the centre of its postal area is used, which is only approximate;
    * 'none': the coordinates stay null.
    """
    violations = coordinate_violations(
        locations.select("provider_id", "place_id", "postal_code", "lat", "lon")
    )
    repair_inputs = violations.withColumns(
        {
            "lat": _parse_degrees(F.col("lat").cast("string"), "N", "S"),
            "lon": _parse_degrees(F.col("lon").cast("string"), "E", "W"),
            "postal_code": F.substring("postal_code", 1, 5),
        }
    )
    area_centers = areas.selectExpr("postal_code", "lat AS area_lat", "lon AS area_lon")
    repair_inputs = join_skewed(
        repair_inputs, _latest_place_points(all_runs), ["place_id"], "left"
    )
    repair_inputs = join_skewed(repair_inputs, area_centers, ["postal_code"], "left")
    repair = F.coalesce(
        _repair_candidate("reread", "lat", "lon"),
        _repair_candidate("unswapped", "lon", "lat"),
        _repair_candidate("same_place", "place_lat", "place_lon"),
        _repair_candidate("postal_area", "area_lat", "area_lon"),
    )
    return repair_inputs.withColumn("repair", repair).selectExpr(
        "provider_id",
        "place_id",
        "reason",
        "coalesce(repair.method, 'none') AS method",
        "repair.lat",
        "repair.lon",
    )
