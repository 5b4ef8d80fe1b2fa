"""Detect providers whose coordinates change between runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermap.config import DEFAULT_RULES, Rules
from tiermap.functions.geo import (
    geo_distance_m,
    geo_point,
    meters_to_miles,
    within_radius,
)
from tiermap.plans.directory.locations import filter_located


def provider_moves(
    locations: DataFrame, min_move_mi: float = 0.1, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each move from a provider's previous known location, and whether it 'entered' or 'left' the home radius."""
    window = "OVER (PARTITION BY provider_id ORDER BY run_date)"
    with_previous = (
        filter_located(locations.filter("provider_id IS NOT NULL"))
        .groupBy("provider_id", "run_date")
        .agg(F.expr("min(struct(lat, lon)) AS point"))
        .selectExpr(
            "*",
            f"lag(run_date) {window} AS previous_run_date",
            f"lag(point) {window} AS previous_point",
        )
    )
    center = geo_point(F.lit(rules.center_lon), F.lit(rules.center_lat))

    def distance_mi(point_column: str, other: Column) -> Column:
        return meters_to_miles(geo_distance_m(F.col(point_column), other))

    return (
        with_previous.withColumns(
            {
                "moved_mi": distance_mi("point", F.col("previous_point")),
                "is_inside": within_radius(
                    distance_mi("point", center), rules.radius_mi
                ),
                "was_inside": within_radius(
                    distance_mi("previous_point", center), rules.radius_mi
                ),
            }
        )
        .filter(F.col("moved_mi") > min_move_mi)
        .selectExpr(
            "provider_id",
            "run_date",
            "previous_run_date",
            "moved_mi",
            "CASE WHEN is_inside = was_inside THEN 'none' WHEN is_inside THEN 'entered' ELSE 'left' END AS crossing",
        )
    )
