"""Tests for the daily refresh across multiple days, including reruns, failures and invalid input."""

import json
import os
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    frame,
    collect_rows,
    run_sql,
)
from tiermap.config import Rules
from tiermap.errors import DataQualityError
from tiermap.plans.directory.recency import latest_ratings
from tiermap.plans.refresh import queries
from tiermap.plans.refresh.daily import run_daily_refresh, stored_row_counts
from tiermap.plans.refresh.digest import condensed_history
from tiermap.plans.refresh.export import read_export
from tiermap.plans.refresh.landing import backfill_ratings, land_ratings, load_locations
from tiermap.plans.refresh.views import view_name
from tiermap.schemas import LISTING, LOCATION_FILE, RATING_FILE, TABLES
from tiermap.sources.catalog import materialize, open_native_table, replace_views
from tiermap.sources.csv_tables import land_partition
from tiermap.sources.inbox import scan_snapshot_or_seed
from tiermap.sources.lake import Lake
from tiermap.sources.places import RecordedService
from tiermap.sources.tables import read_table
from tiermap.sql_text import load_sql

MONDAY, TUESDAY = "2025-01-06", "2025-01-07"
NOON = datetime(2025, 1, 7, 12, tzinfo=UTC)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, str(tmp_path / "the lake"))


@pytest.fixture
def seed(spark):
    return frame(spark, LISTING, [("s1", "Alpha")])


@pytest.fixture
def service(spark):
    """Alpha is found on both days. Beta is found on Monday, and its search fails on Tuesday."""

    def make_search_body(place_id, rating):
        return json.dumps(
            {"places": [{"id": place_id, "rating": rating, "userRatingCount": 40}]}
        )

    searches = [
        ("Alpha Minnesota MN", 1, MONDAY, NOON, 200, 1, make_search_body("a", 3.5)),
        ("Beta Minnesota MN", 2, MONDAY, NOON, 200, 1, make_search_body("b", 4.0)),
        ("Alpha Minnesota MN", 3, TUESDAY, NOON, 200, 1, make_search_body("a", 4.5)),
        ("Beta Minnesota MN", 4, TUESDAY, NOON, 500, 1, None),
    ]
    body = '{"phone":"612-555-0100","location":{"latitude":45,"longitude":-93}}'
    calls = [("a", MONDAY), ("b", MONDAY), ("a", TUESDAY)]
    details = [
        (place_id, request_id, day, NOON, 200, 1, body)
        for request_id, (place_id, day) in enumerate(calls)
    ]
    return RecordedService(
        frame(spark, "search_responses", searches),
        frame(spark, "detail_responses", details),
    )


def write_input_file(
    lake, run_date, text="provider_id,display_name,phone\np1,Alpha,\np2,Beta,own\n"
):
    path = Path(lake.inbox, run_date, "providers.csv")
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def read_exported_providers(spark, lake, run_date):
    return read_export(spark, lake, run_date).select(
        "provider_id", "phone", "tier", "within_35_miles"
    )


def test_consecutive_runs_with_idempotent_rerun(spark, lake, service, seed):
    for day in (MONDAY, TUESDAY, TUESDAY):
        write_input_file(lake, day)
        report = run_daily_refresh(spark, lake, service, day, seed=seed)

    assert (report.map_rows, report.failed_searches, report.failed_details) == (2, 1, 0)
    assert_rows(
        read_exported_providers(spark, lake, MONDAY),
        [("p1", "612-555-0100", "Silver", True), ("p2", "own", "Gold", True)],
    )
    assert_rows(
        read_exported_providers(spark, lake, TUESDAY),
        [("p1", "612-555-0100", "Gold", True), ("p2", "own", "Gold", False)],
    )
    assert spark.table(lake.table("bronze", "ratings")).count() == 3
    for name in (view_name(lake, "provider_map_v"), lake.table("gold", "provider_map")):
        assert_rows(spark.table(name), collect_rows(read_export(spark, lake, TUESDAY)))

    land_ratings(
        frame(spark, RATING_FILE, [("p2", 1.0, 5, "feed", None, NOON.date())]),
        lake,
        "feed",
        TUESDAY,
    )
    tiers = spark.sql(
        f"SELECT provider_id, tier FROM {view_name(lake, 'provider_map_v')}"
    )
    assert_rows(tiers, [("p1", "Gold"), ("p2", "Bronze")])


def test_failed_run_exports_nothing_and_restarts_cleanly(spark, lake, service, seed):
    write_input_file(lake, MONDAY)
    with pytest.raises(ValueError, match="detail_log"):
        run_daily_refresh(
            spark, lake, replace(service, detail_log=None), MONDAY, seed=seed
        )
    assert_rows(
        stored_row_counts(spark, lake, MONDAY).select("artifact", "row_count"),
        [("ratings", 2)],
    )

    run_daily_refresh(spark, lake, service, MONDAY, seed=seed)
    counts = stored_row_counts(spark, lake, MONDAY).select("artifact", "row_count")
    assert_rows(counts, [("ratings", 2), ("locations", 2), ("export", 2)])


def test_seeded_run_applies_custom_rules_and_empty_file_is_rejected(
    spark, lake, service, seed, caplog
):
    rules = Rules(gold_rating=3.5, center_lat=47.0, radius_mi=200)
    run_daily_refresh(
        spark, lake, service, MONDAY, seed=seed, rules=rules, single_file=False
    )
    assert "writing the seed" in caplog.text
    assert_rows(
        read_exported_providers(spark, lake, MONDAY),
        [("s1", "612-555-0100", "Gold", True)],
    )
    assert_rows(
        spark.table(view_name(lake, "provider_map_v")),
        collect_rows(read_export(spark, lake, MONDAY)),
    )

    write_input_file(lake, TUESDAY, "provider_id\n")
    with pytest.raises(DataQualityError):
        run_daily_refresh(spark, lake, service, TUESDAY, seed=seed)
    assert not Path(lake.export(TUESDAY)).parent.exists()
    assert spark.table(lake.table("gold", "provider_map")).count() == 1


def test_late_arriving_provider_file_overrides_seed(spark, lake, seed):
    def read_snapshot():
        return scan_snapshot_or_seed(spark, lake, [MONDAY], seed).select(
            "provider_id", "seeded"
        )

    assert_rows(read_snapshot(), [("s1", True)])
    write_input_file(lake, MONDAY, "provider_id\np1\n")
    assert_rows(read_snapshot(), [("p1", False)])


def test_failed_strict_load_preserves_previous_locations(spark, lake):
    for day, lat in ((MONDAY, None), (TUESDAY, "44,9")):
        land_partition(
            frame(spark, LOCATION_FILE, [{"lat": lat, "lon": "1"}]),
            lake.locations,
            "feed",
            day,
        )
    load_locations(spark, lake, MONDAY, strict=True)
    with pytest.raises(DataQualityError, match="unreadable"):
        load_locations(spark, lake, TUESDAY, strict=True)
    assert_rows(
        spark.table(lake.table("bronze", "locations")).select("run_date"), [(MONDAY,)]
    )
    assert_rows(
        load_locations(spark, lake, TUESDAY).select("lat", "lon", "run_date"),
        [(None, 1.0, TUESDAY)],
    )
    assert_rows(
        spark.read.parquet(lake.quarantine("coordinates", TUESDAY)).select("lat"),
        [("44,9",)],
    )


def test_backfill_is_idempotent_and_clears_partition_without_matches(
    spark, lake, service
):
    for source in ("google_places", "feed"):
        land_ratings(frame(spark, RATING_FILE, [("stale",)]), lake, source, TUESDAY)
    listings = [
        {"provider_id": "p2", "display_name": "Beta", "run_date": day}
        for day in (MONDAY, TUESDAY)
    ]
    snapshots = frame(spark, "provider_snapshots", listings)
    for dates in ([TUESDAY, MONDAY, TUESDAY], [MONDAY]):
        history = backfill_ratings(lake, snapshots, service.search_log, dates)
        expected = [("p2", "google_places", MONDAY), ("stale", "feed", TUESDAY)]
        assert_rows(history.select("provider_id", "source", "run_date"), expected)


def test_backfill_rejects_run_missing_from_search_log(spark, lake, service):
    landed = land_ratings(
        frame(spark, RATING_FILE, [("kept",)]), lake, "google_places", "2025-01-01"
    )
    snapshots = frame(
        spark,
        "provider_snapshots",
        [{"run_date": day} for day in ("2025-01-01", MONDAY)],
    )
    with pytest.raises(DataQualityError, match="for 2025-01-01$"):
        backfill_ratings(lake, snapshots, service.search_log, ["2025-01-01", MONDAY])
    assert_rows(landed.select("provider_id"), [("kept",)])


def test_digest_skips_processed_files_until_one_changes(spark, lake):
    def write_ratings(run_date, *ratings):
        rows = [
            (provider, rating, 1, "feed", None, date.fromisoformat(run_date))
            for provider, rating in ratings
        ]
        land_partition(frame(spark, RATING_FILE, rows), lake.ratings, "feed", run_date)

    def read_latest(run_date):
        return latest_ratings(condensed_history(spark, lake, run_date)).select(
            "provider_id", "rating"
        )

    write_ratings("2025-01-01", ("old", 1.0), ("often", 1.0))
    write_ratings("2025-01-02", ("often", 2.0))
    assert_rows(read_latest("2025-01-02"), [("old", 1.0), ("often", 2.0)])

    # Corrupt the first run's files but preserve their size and mtime, so rereading them would fail.
    for path in Path(lake.ratings).glob("*/run_date=2025-01-01/*.csv"):
        file_stat = path.stat()
        path.write_bytes(b"?" * file_stat.st_size)
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    for rating in (5.0, 3.0):
        write_ratings("2025-01-03", ("often", rating))
        assert_rows(read_latest("2025-01-03"), [("old", 1.0), ("often", rating)])

    write_ratings("2025-01-01", ("backfilled", 4.0))
    for run_date in ("2025-01-03", "2025-01-02", "2025-01-04"):
        assert_rows(read_latest(run_date), [("backfilled", 4.0), ("often", 3.0)])


def test_views_over_partitioned_tables_match_reference_sql(
    spark, awkward_dir, lake, tmp_path
):
    for name in ("provider_snapshots", "rating_history", "location_snapshots"):
        read_table(spark, awkward_dir, name).write.partitionBy("run_date").parquet(
            f"{tmp_path}/{name}.parquet"
        )
    for _ in range(2):
        queries.publish_views(spark, str(tmp_path), output=lake.root)
    sql_name_by_view = {
        "ratings_latest_v": "latest_ratings",
        "locations_v": "load_locations",
        "provider_geo_v": "provider_geo",
        "provider_directory_tiered_v": "tiered_directory",
        "provider_map_v": "provider_map",
    }
    for view, sql_name in sql_name_by_view.items():
        assert_matches_sql(
            spark.table(view_name(lake, view)), awkward_dir, load_sql(sql_name)
        )


def test_views_reflect_new_files_and_new_data_dir_in_default_session(
    plain_spark, lake, small_dir, tmp_path
):
    def make_rating_row(rating, day):
        return (
            "p1",
            rating,
            50,
            "feed",
            None,
            date(2025, 1, day),
            "a/b+c",
            f"2025-01-0{day}",
        )

    def assert_view_row(rating, tier):
        assert_rows(
            plain_spark.sql(
                f"SELECT rating, tier FROM {view_name(lake, 'provider_map_v')}"
            ),
            [(rating, tier)],
        )

    history_dir = tmp_path / "rating_history.parquet"
    history_dir.mkdir()
    for name, rows in (
        ("provider_snapshots", [{"provider_id": "p1", "run_date": MONDAY}]),
        ("location_snapshots", []),
    ):
        pq.write_table(
            make_arrow_table(TABLES[name], rows), tmp_path / f"{name}.parquet"
        )
    pq.write_table(
        make_arrow_table(TABLES["rating_history"], [make_rating_row(2.0, 1)]),
        history_dir / "first.parquet",
    )
    queries.publish_views(plain_spark, str(tmp_path), output=lake.root)
    assert_view_row(2.0, "Bronze")

    pq.write_table(
        make_arrow_table(TABLES["rating_history"], [make_rating_row(4.9, 2)]),
        history_dir / "second.parquet",
    )
    assert_view_row(4.9, "Gold")
    land_ratings(
        frame(plain_spark, "rating_history", [make_rating_row(3.1, 2)]),
        lake,
        "a/b+c",
        "2025-01-02",
    )
    assert_view_row(3.1, "Silver")
    external_file = Path(
        lake.ratings, "source=other", "run_date=2025-01-03", "ratings.csv"
    )
    external_file.parent.mkdir(parents=True)
    external_file.write_text(
        "ID,Stars,Count,By,Place,Day\np1,1.5,7,other,,2025-01-03 10:00:00\n"
    )
    assert_view_row(1.5, "Bronze")

    row_counts = queries.publish_views(plain_spark, small_dir, output=lake.root).filter(
        "view_name = 'provider_map_v'"
    )
    assert row_counts.first().row_count == len(
        run_sql(small_dir, load_sql("provider_map"))
    )


def test_failed_overwrite_preserves_table_and_views(spark, lake):
    materialize(spark.range(3), lake, "gold", "numbers")
    view = lake.table("gold", "numbers_v")
    replace_views(
        spark, {view: f"SELECT sum(id) AS total FROM {lake.table('gold', 'numbers')}"}
    )
    failing_df = spark.range(99).selectExpr(
        "if(id < 98, id, raise_error('stopped')) AS id"
    )
    for expected_total, next_row_count in ((3, 5), (10, 2)):
        with pytest.raises(Exception, match="stopped"):
            materialize(failing_df, lake, "gold", "numbers")
        assert_rows(spark.table(view), [(expected_total,)])
        assert_rows(
            open_native_table(spark, lake, "gold", "numbers", {"id": "bigint"})
            .groupBy()
            .sum(),
            [(expected_total,)],
        )
        materialize(spark.range(next_row_count), lake, "gold", "numbers")
    assert_rows(spark.table(view), [(1,)])
    assert_rows(
        materialize(
            spark.sql("SELECT 7L AS id, 'new' AS added"), lake, "gold", "numbers"
        ),
        [(7, "new")],
    )
