"""Tests for repairing locations with missing or invalid coordinates. The invalid coordinates are synthetic."""

from pyspark.sql import functions as F

from tests.support import assert_rows, frame, miles_between
from tiermap.operators.runs import current_run_date
from tiermap.plans.directory.locations import filter_located
from tiermap.plans.geo.repairs import repair_locations
from tiermap.schemas import string_columns
from tiermap.sources.tables import read_table

LOCATION = string_columns(
    "provider_id", "lat", "lon", "place_id", "postal_code", "run_date"
)


def test_uses_first_successful_repair_method(spark):
    cases = {
        ("comma", "44,5", " -93,25 ", "known"): ("reread", 44.5, -93.25),
        ("hemispheres", "33.5°S", "70 W"): ("reread", -33.5, -70.0),
        ("swapped", "-93.25", "44.5"): ("unswapped", 44.5, -93.25),
        ("sign and hemisphere", "44.5", "-93 W", "known"): ("same_place", 45.0, -93.0),
        ("half", "44.5", None, "known", "55401"): ("same_place", 45.0, -93.0),
        ("new place", "NaN", "NaN", "new", "55401-1234"): ("postal_area", 46.0, -94.0),
        ("no clue", None, "", "", "00000"): ("none", None, None),
        (None, "95", "100"): ("none", None, None),
    }
    history_rows = [
        ("a", "40", "-90", "known", None, "2025-01-01"),
        ("b", "45", "-93", "known", None, "2025-01-02"),
        ("c", "0", "0", "known", None, "2025-01-03"),
        ("d", "10", "10", "", None, "2025-01-03"),
    ]
    locations = frame(spark, LOCATION, [*cases, ("fine", "45", "-93")])
    areas = frame(
        spark, "postal_areas", [{"postal_code": "55401", "lat": 46.0, "lon": -94.0}]
    )
    repaired = repair_locations(locations, frame(spark, LOCATION, history_rows), areas)
    assert_rows(
        repaired.drop("place_id", "reason"),
        [(case[0], *repair) for case, repair in cases.items()],
    )


def test_recovers_missing_coordinates_from_earlier_runs(spark, sample_dir):
    snapshots = read_table(spark, sample_dir, "location_snapshots")
    is_current = F.col("run_date") == current_run_date(snapshots)
    # Encode the original coordinates in provider_id so the repair error can be measured.
    masked = filter_located(snapshots.filter(is_current)).withColumns(
        {
            "provider_id": F.concat_ws(" ", "lat", "lon"),
            "lat": F.lit(""),
            "lon": F.lit(""),
        }
    )
    repaired = repair_locations(
        masked,
        snapshots.filter(~is_current),
        read_table(spark, sample_dir, "postal_areas"),
    )
    errors_mi = [
        miles_between(tuple(map(float, row.provider_id.split())), (row.lat, row.lon))
        for row in repaired.filter("method = 'same_place'").collect()
    ]
    assert len(errors_mi) >= 0.7 * masked.count()
    assert sum(error <= 0.1 for error in errors_mi) >= 0.9 * len(errors_mi)
