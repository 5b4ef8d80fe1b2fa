"""Compare latest ratings with a reference sort, using boundary values of the candidate prefilter."""

import math
import random
from datetime import date

from tests.support import assert_rows, frame
from tiermap.plans.directory.recency import (
    LATEST_RATING,
    latest_rating_candidates,
    latest_ratings,
)

RATINGS = [
    None,
    math.nan,
    -0.01,
    0.0,
    4.35,
    4.351,
    math.nextafter(4.35, 0),
    4.36,
    5.0,
    5.01,
]
REVIEW_COUNTS = [None, -1, 0, 1, 999_998, 999_999, 1_000_000, 2**63 - 1]
DAYS = [None, date.min, date(1969, 12, 31), date(1970, 1, 1), date.max]


def winner(ratings):
    def sort_key(row):
        _, rating, count, source, day = row
        descending_keys = [
            (value is None, -(value or 0))
            for value in (day and day.toordinal(), rating, count)
        ]
        return descending_keys[0], source or "", *descending_keys[1:]

    cleaned = [
        (key, None if rating is math.nan else rating, *rest)
        for key, rating, *rest in ratings
    ]
    return min(cleaned, key=sort_key)


def test_latest_ratings_match_reference_sort(spark):
    rng = random.Random(6)
    histories = []
    for i in range(2000):
        # Use few distinct values per provider so that the later tie-breakers are exercised.
        choices = [
            rng.sample(values, 2)
            for values in (RATINGS, REVIEW_COUNTS, [None, "a", "a", "b"], DAYS)
        ]
        histories.append(
            [(f"p{i}", *map(rng.choice, choices)) for _ in range(rng.randint(1, 12))]
        )
    history = frame(
        spark, LATEST_RATING, [row for ratings in histories for row in ratings]
    ).repartition(5)
    assert_rows(latest_ratings(history), map(winner, histories))


def test_typical_history_has_one_candidate_per_source(spark):
    rows = [
        ("p1", 4.3, day, source, date(2025, 1, day))
        for day in range(1, 32)
        for source in "ab"
    ]
    candidates = latest_rating_candidates(
        frame(spark, LATEST_RATING, rows), "provider_id"
    )
    assert_rows(
        candidates.select("rating_source", "reviews_count"), [("a", 31), ("b", 31)]
    )


def test_history_with_nulls_has_one_candidate_per_source(spark):
    days = [date(2025, 1, day) for day in range(1, 32)]
    rows = [("p1", 4.3, None, "uncounted", day) for day in days]
    rows += [
        ("p1", rating, day.day, "unrated", day)
        for day in days
        for rating in (None, math.nan)
    ]
    rows += [("p1", 4.3, day.day, "undated", None) for day in days]
    candidates = latest_rating_candidates(
        frame(spark, LATEST_RATING, rows), "provider_id"
    )
    expected = [
        ("uncounted", None, days[-1]),
        ("unrated", 31, days[-1]),
        ("undated", 31, None),
    ]
    assert_rows(
        candidates.select("rating_source", "reviews_count", "fetched_at"), expected
    )
