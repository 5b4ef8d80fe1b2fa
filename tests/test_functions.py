"""Edge-case tests for column functions."""

import math
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import frame
from tiermap.functions.casts import finite_number, strict_cast, whole_number
from tiermap.functions.contacts import phone_e164, site_host
from tiermap.functions.dates import calendar_date, run_date_or_today, written_date
from tiermap.functions.geo import (
    geo_distance_m,
    geo_point,
    meters_to_miles,
    within_radius,
)
from tiermap.functions.text import default_if_empty, strip_whitespace, trigrams, words
from tiermap.functions.tiers import tier


def evaluate(spark, function, data_types, inputs):
    """Apply a column function to each tuple of inputs."""
    schema = {f"c{i}": data_type for i, data_type in enumerate(data_types)}
    return [
        row[0]
        for row in frame(spark, schema, inputs)
        .select(function(*map(F.col, schema)))
        .collect()
    ]


def test_tier(spark):
    cases = {
        (3.8, 30): "Gold",
        (3.8, 29): "Silver",
        (5.0, 0): "Silver",
        (3.79, 500): "Silver",
        (3.0, 1): "Silver",
        (3.5, None): "Silver",
        (4.9, None): "Bronze",
        (3.8, None): "Bronze",
        (2.99, 500): "Bronze",
        (None, 100): "Bronze",
        (None, 1): "Bronze",
        (None, None): "Bronze",
        (math.nan, 100): "Bronze",
    }
    assert evaluate(spark, tier, ["double", "bigint"], cases) == list(cases.values())


def miles_from_center(lat, lon):
    return meters_to_miles(
        geo_distance_m(geo_point(lon, lat), geo_point(F.lit(-93.265), F.lit(44.9778)))
    )


def test_distance(spark):
    cases = {
        (44.9778, -93.265): 0.0,
        (44.9778, 266.735): 0.0,
        (45.4843, -93.265): 34.9958,
        (45.4844, -93.265): 35.0027,
        (45.9778, -93.265): 69.0934,
        (44.9778, -92.265): 48.8750,
        (-44.9778, 86.735): 12436.8155,
        (45.0, None): None,
    }
    distances = evaluate(spark, miles_from_center, ["double", "double"], cases)
    assert distances == pytest.approx(list(cases.values()), abs=1e-4)


@pytest.mark.parametrize("point", [(91.0, 0.0), (math.nan, 0.0), (0.0, math.inf)])
def test_invalid_point_fails(spark, point):
    with pytest.raises(PySparkException, match="Not a point on the globe"):
        evaluate(spark, miles_from_center, ["double", "double"], [point])


def test_within_radius_is_inclusive_and_never_null(spark):
    assert evaluate(
        spark, within_radius, ["double"], [(35.0,), (35.0001,), (None,)]
    ) == [True, False, False]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (strip_whitespace, {"\t\xa0 a  b\u3000\n": "a  b", " ": "", None: None}),
        (lambda text: default_if_empty(text, "x"), {"": "x", None: "x", " ": " "}),
        (
            words,
            {
                "Cafe\u0301-ÉTÉ_2 \U0001f600": ["café", "été", "2"],
                "...": [],
                None: None,
            },
        ),
        (
            trigrams,
            {
                "aaaa b": ["aaa", "aa ", "a b"],
                "a\U00020000bc": ["a\U00020000b", "\U00020000bc"],
                "ab": [],
            },
        ),
        (
            finite_number,
            {
                "+4.5E1": 45.0,
                ".5": 0.5,
                "5.": 5.0,
                "NaN": None,
                "1e999": None,
                "1d": None,
                "1\n": None,
            },
        ),
        (
            whole_number,
            {"-007": -7, "9223372036854775808": None, "1.0": None, " 1": None},
        ),
        (calendar_date, {"2025-01-02 23:59:00": date(2025, 1, 2)}),
        (
            written_date,
            {
                "2024-02-29 23:59:59": date(2024, 2, 29),
                "2025-02-29": None,
                "2025-1-2": None,
            },
        ),
        (
            written_date,
            {
                "2025-01-02 24:00:00": None,
                "2025-01-02T10:00:00": None,
                "0000-01-01": None,
            },
        ),
        (
            phone_e164,
            {
                "1 (612) 555-0100 ext. 4": "+16125550100",
                "112-555-0100": None,
                "tel 6125550100": None,
            },
        ),
        (
            site_host,
            {
                " HTTP://WWW.A.example:80/x": "a.example",
                "www.example": None,
                "ftp://a.example": None,
            },
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert evaluate(spark, function, ["string"], [(text,) for text in cases]) == list(
        cases.values()
    )


def test_strict_cast_rejects_invalid_input_with_ansi_disabled(spark, configure):
    configure({"spark.sql.ansi.enabled": "false"})

    def to_double(column):
        return strict_cast(column, "double")

    assert evaluate(spark, to_double, ["string"], [("1.5",), (None,)]) == [1.5, None]
    with pytest.raises(PySparkException, match="Cannot read as double: 44,9"):
        evaluate(spark, to_double, ["string"], [("44,9",)])


def test_run_date():
    assert (
        run_date_or_today(date(2025, 1, 2))
        == run_date_or_today("2025-01-02")
        == "2025-01-02"
    )
    assert date.fromisoformat(run_date_or_today()) <= date.today()
    with pytest.raises(ValueError):
        run_date_or_today("../other")
