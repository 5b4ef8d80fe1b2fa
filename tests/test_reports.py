"""Boundary-case tests for reports, using small synthetic inputs and hand-calculated results."""

import math
from datetime import UTC, date, datetime

from tests.support import assert_rows, frame
from tiermap.plans.dashboard.selections import gold_shortfalls
from tiermap.plans.dashboard.standings import category_standings
from tiermap.plans.dashboard.summaries import dashboard_totals, distance_rings
from tiermap.plans.directory.as_of import map_changes
from tiermap.plans.lookup.audit import lookup_waste, stray_match_tiers
from tiermap.plans.lookup.enrich import attach_details, detail_rejects
from tiermap.plans.ratings.series import (
    compact_history,
    tier_mix_by_day,
    tier_tenure,
    tier_transitions,
)
from tiermap.plans.ratings.signals import review_growth
from tiermap.schemas import PROVIDER_MAP, string_columns

RUN_DATE = "2025-01-06"
GOLD = (3.8, 30)
SILVER = (3.8, 29)
BRONZE = (2.99, 500)


def map_rows(spark, columns, rows):
    return frame(
        spark,
        {name: PROVIDER_MAP.get(name, "string") for name in columns.split()},
        rows,
    )


def january_date(day):
    return day and date(2025, 1, day)


def rating(
    provider_id, day, metrics, place_id=None, source="google_places", run_date=RUN_DATE
):
    return provider_id, *metrics, "feed", place_id, january_date(day), source, run_date


def call(key, request_id, status, body=None, minute=0, run_date=RUN_DATE):
    return (
        key,
        request_id,
        run_date,
        datetime(2025, 1, 6, 0, minute, tzinfo=UTC),
        status,
        1,
        body,
    )


def test_gold_shortfalls(spark):
    directory = [
        ("gold", "Gold", 3.8, 30),
        *[("one review", "Silver", 3.8, 29)] * 2,
        ("stars", "Silver", 3.5, 30),
        ("both", "Bronze", 2.8, -4),
        ("uncounted", "Bronze", 4.9, None),
        ("unrated", "Bronze", None, 40),
        (None, "Bronze", 1.0, 1),
    ]
    expected = [
        ("one review", "Silver", 0.0, 1, "reviews"),
        ("stars", "Silver", 0.3, 0, "rating"),
        ("both", "Bronze", 1.0, 30, "rating_and_reviews"),
        ("uncounted", "Bronze", 0.0, None, "unknown_reviews"),
        ("unrated", "Bronze", None, 0, "unrated"),
    ]
    assert_rows(
        gold_shortfalls(
            map_rows(spark, "provider_id tier rating reviews_count", directory)
        ),
        expected,
    )


def test_category_standings(spark):
    spas = [
        ("few", 5.0, 10),
        ("many", 4.5, 90),
        ("uncounted", 4.5, None),
        ("negative", 4.0, -5),
        ("poor", 2.0, 30),
    ]
    ignored = [
        ("Spa", None, "percent", 87.0, 9),
        (" ", None, "blank", 4.0, 9),
        ("spa", None, None, 1.0, 9),
    ]
    directory = map_rows(
        spark,
        "category tier provider_id rating reviews_count",
        [(" Spa", None, *spa) for spa in spas] + ignored,
    )
    # The mean rating is 4, so 'few' scores (10 * 5 + 30 * 4) / 40.
    expected = [("many", 4.375, 1, 80.0), ("few", 4.25, 2, 60.0), ("poor", 3.0, 5, 0.0)]
    rankings = category_standings(directory).select(
        "provider_id", "score", "rank_no", "percentile"
    )
    assert_rows(
        rankings, [*expected, ("uncounted", 4.0, 3, 20.0), ("negative", 4.0, 3, 20.0)]
    )


def test_dashboard_totals(spark):
    rows = [
        ("a", "spa", 5.0, 1.0),
        ("a", "spa", 1.0, 2.0),
        (None, None, 87.0, 10.0),
        ("b", None, 3.0, 2.0001),
    ]
    rows += [("c", "gym", None, None)]
    provider_map = map_rows(
        spark,
        "provider_id category rating distance_mi tier within_35_miles",
        [(*row, "Gold", True) for row in rows],
    )
    totals = dashboard_totals(provider_map)
    by_category = [
        (3, "spa", 2, 1, 3.0, 1.5),
        (3, None, 2, 1, 3.0, 6.00005),
        (3, "gym", 1, 1, None, None),
    ]
    top_level_rollups = totals.filter("rolled_up IN (3, 7)").drop(
        "tier", "within_35_miles"
    )
    assert_rows(top_level_rollups, [*by_category, (7, None, 5, 3, 3.0, 2.00005)])


def test_distance_rings(spark):
    providers = map_rows(
        spark,
        "tier distance_mi",
        [("Gold", miles) for miles in (0.0, 5.0, 5.01, 20.0, None)],
    )
    assert_rows(
        distance_rings(providers),
        [("Gold", 5, 2, 2, 0.5), ("Gold", 10, 1, 3, 0.75), ("Gold", 20, 1, 4, 1.0)],
    )


def test_map_changes(spark):
    first, second, third = dates = ["2025-01-01", "2025-02-01", "2025-03-01"]
    snapshot_rows = [
        (first, "rises", "Silver", None, False),
        (second, "rises", "Gold", 45.0, False),
        (second, "rises", "Gold", 45.0, True),
        (third, "rises", "Bronze", 45.0, False),
        (first, "skips", "Gold", 45.0, True),
        (third, "skips", "Bronze", None, False),
        (second, "is lost", "Gold", 45.0, False),
        (third, "is lost", "Gold", None, False),
        (first, None, "Gold", 45.0, True),
        (second, None, "Bronze", None, False),
    ]
    changes = map_changes(
        map_rows(spark, "as_of provider_id tier lat within_35_miles", snapshot_rows),
        dates,
    )
    assert_rows(changes, [(second, 1, 1, 0, 1, 0, 1, 0), (third, 2, 0, 1, 0, 1, 0, 1)])


def test_lookup_waste(spark):
    searches = [
        call("spoiled", 9, 200),
        call("spoiled", 1, None, minute=1),
        *[call("logged twice", 2, 299)] * 2,
    ]
    searches += [
        call("recovers", 3, 300),
        call("recovers", 4, 200),
        call("never", 5, 500),
        call("never", 6, 199),
    ]
    details = [call("spoiled", 1, 200), call("spoiled", 2, 500, run_date="2025-01-07")]
    result = lookup_waste(
        frame(spark, "search_responses", searches),
        frame(spark, "detail_responses", details),
    )
    expected = [
        ("search", RUN_DATE, 7, 4, 3, 4, 1),
        ("details", RUN_DATE, 1, 1, 0, 0, 0),
    ]
    assert_rows(result, [*expected, ("details", "2025-01-07", 1, 1, 0, 1, 0)])


def test_detail_rejects(spark):
    valid_body = '{"city":"Edina"}'
    calls = [
        call("fine", 1, 500),
        call("fine", 2, 200, valid_body),
        call("gone", 3, 200, valid_body),
        call("gone", 4, 404, valid_body),
    ]
    calls += [
        call("empty", 5, 200, "{}"),
        call("cut", 6, 200, valid_body[:-1]),
        call("old", 7, 200, valid_body, 0, "2025-01-01"),
    ]
    matches = [
        ("p", place_id, RUN_DATE)
        for place_id in ("fine", "gone", "empty", "cut", "old", None)
    ]
    enriched = attach_details(
        frame(spark, string_columns("provider_id", "places_id", "run_date"), matches),
        frame(spark, "detail_responses", calls),
    )
    expected_reasons = {
        "gone": "HTTP status 404",
        "empty": "the body is an empty object",
        "cut": "the body is missing or not JSON",
        "old": "no response",
    }
    assert_rows(detail_rejects(enriched).drop("provider_id"), expected_reasons.items())


def test_stray_match_tiers(spark):
    history = [
        rating("strays", 1, BRONZE, "a"),
        rating("strays", 2, GOLD, "a"),
        rating("strays", 3, SILVER, "b"),
    ]
    history += [
        rating("strays", 4, GOLD, "a", source="feed"),
        rating("strays", 5, GOLD, ""),
    ]
    history += [rating("split", 1, GOLD, "a"), rating("split", 2, SILVER, "b")]
    history += [
        rating("returns", 1, GOLD, "a"),
        rating("returns", 2, SILVER, "b"),
        rating("returns", 3, GOLD, "a"),
    ]
    mismatches = stray_match_tiers(frame(spark, "rating_history", history))
    assert_rows(mismatches, [("strays", "b", "Silver", "a", "Gold", 2 / 3)])


def tier_history(spark):
    """Build a rating history with runs from January 3 to 6. One provider also has ratings before and after them."""
    rows = [
        rating("a", day, metrics)
        for day, metrics in [(1, GOLD), (4, SILVER), (5, SILVER), (7, GOLD)]
    ]
    rows += [
        rating("a", 4, BRONZE),
        rating("b", 6, (math.nan, 99)),
        rating("b", None, GOLD),
    ]
    return frame(
        spark, "rating_history", [*rows, rating(None, 3, GOLD, run_date="2025-01-03")]
    )


def test_tier_tenure(spark):
    expected = [
        ("a", "Silver", january_date(4), 1, 3, 3, 0),
        ("b", "Bronze", january_date(6), 0, 0, 0, 1),
    ]
    assert_rows(tier_tenure(tier_history(spark)), expected)


def test_tier_mix_by_day(spark):
    counts = {"Gold": [1, 0, 0, 0], "Silver": [0, 1, 1, 1], "Bronze": [0, 0, 0, 1]}
    expected = [
        (january_date(day), tier, count)
        for tier, daily in counts.items()
        for day, count in enumerate(daily, 3)
    ]
    assert_rows(tier_mix_by_day(tier_history(spark)), expected)


def test_tier_transitions(spark):
    transitions = [
        ("Gold", "Silver", 1, 1, 1.0),
        ("Silver", "Silver", 1, 1, 0.5),
        ("Silver", "Gold", 1, 1, 0.5),
    ]
    assert_rows(
        tier_transitions(tier_history(spark)),
        [(january_date(1), *transition) for transition in transitions],
    )


def test_compact_history(spark):
    periods = [
        ("a", 1, 1, *GOLD, 1),
        ("a", 4, 5, *SILVER, 2),
        ("a", 7, 7, *GOLD, 1),
        ("b", 6, 6, None, 99, 1),
    ]
    expected = [
        (provider_id, january_date(start), january_date(end), *rest)
        for provider_id, start, end, *rest in periods
    ]
    assert_rows(compact_history(tier_history(spark)), expected)


def test_review_growth(spark):
    counts = [(1, 10), (2, 40), (28, 20), (29, 24), (29, 17), (30, -1), (31, 11)]
    history = [rating("a", day, (4.0, count)) for day, count in counts] + [
        rating("a", 31, (4.0, 5), source="feed")
    ]
    growth = review_growth(frame(spark, "rating_history", history))
    rows_without_baseline = [(count, None, None, None) for count in (10, 40, 20, 5)]
    expected = [
        *rows_without_baseline,
        (24, january_date(1), 14, 0.5),
        (11, january_date(2), -29, -1.0),
    ]
    assert_rows(
        growth.select("reviews_count", "base_day", "gained", "gained_per_day"), expected
    )
