"""Geospatial point and distance functions using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiermap.config import DEFAULT_RULES, Rules
from tiermap.functions.casts import finite_number

EARTH_RADIUS_M = 6_371_008.8
METERS_PER_MILE = 1609.344


def parse_coordinate(value: Column) -> Column:
    """Parse a string or numeric column as degrees; return null unless the trimmed value is a finite decimal."""
    return finite_number(F.trim(value.cast("string")))


def is_valid_point(lat: Column, lon: Column) -> Column:
    """Check that latitude is within [-90, 90] and longitude is finite (it wraps around). Nulls propagate."""
    return (F.abs(lat) <= 90) & (F.abs(lon) < math.inf)


def geo_point(lon: Column, lat: Column) -> Column:
    """Build a (lon, lat) struct. Return null if either is null, and fail the query on invalid coordinates."""
    point = F.struct(lon.alias("lon"), lat.alias("lat"))
    invalid_point_error = F.raise_error(
        F.concat(F.lit("Not a point on the globe: "), point.cast("string"))
    )
    validated_point = F.when(is_valid_point(lat, lon), point).otherwise(
        invalid_point_error
    )
    return F.when(lon.isNotNull() & lat.isNotNull(), validated_point)


def great_circle_m(
    lat_a: Column,
    lon_a: Column,
    lat_b: Column,
    lon_b: Column,
    earth_radius_m: float = EARTH_RADIUS_M,
) -> Column:
    """Compute the haversine distance in meters; return null if any coordinate is null."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = F.sin(F.radians(lon_b % 360 - lon_a % 360) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    # Floating-point error can push the haversine of antipodal points just above 1, where asin returns NaN.
    return F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2)) * (2 * earth_radius_m)


def geo_distance_m(
    point_a: Column, point_b: Column, earth_radius_m: float = EARTH_RADIUS_M
) -> Column:
    """Compute the great-circle distance in meters between two `geo_point` structs."""
    return great_circle_m(
        point_a["lat"], point_a["lon"], point_b["lat"], point_b["lon"], earth_radius_m
    )


def meters_to_miles(meters: Column) -> Column:
    """Convert meters to international miles without rounding."""
    return meters / METERS_PER_MILE


def meters_from_center(
    lat: Column, lon: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Compute the great-circle distance in meters from the center of the home market."""
    return great_circle_m(lat, lon, F.lit(rules.center_lat), F.lit(rules.center_lon))


def within_radius(distance: Column, limit: float = DEFAULT_RULES.radius_mi) -> Column:
    """Check whether the distance is at most the limit. A null distance returns false, never null."""
    return F.coalesce(distance <= limit, F.lit(False))


def unit_vector(lat_col: str = "lat", lon_col: str = "lon") -> dict[str, Column]:
    """Return Cartesian x, y and z columns on the unit sphere, avoiding edge cases at the poles and antimeridian."""
    return {
        "x": F.expr(f"cos(radians({lat_col})) * cos(radians({lon_col} % 360))"),
        "y": F.expr(f"cos(radians({lat_col})) * sin(radians({lon_col} % 360))"),
        "z": F.expr(f"sin(radians({lat_col}))"),
    }


def chord_length(distance_m: float) -> float:
    """Convert a great-circle distance in meters to the Euclidean distance between the points' unit vectors."""
    return 2 * math.sin(min(distance_m / EARTH_RADIUS_M, math.pi) / 2)
