"""Small synthetic test tables in which nearly every value is an edge case."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta

RUN_DATES = ["2025-01-06", "2025-02-03", "2025-03-03", "2025-03-31", "2025-04-01"]

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
PROVIDER_IDS = [
    None,
    "",
    " p1",
    "P1",
    "\uff5e",
    "\U0001f600",
    *(f"p{i}" for i in range(60)),
]
TEXTS = [
    None,
    "",
    " ",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "cr\r\nlf",
    "end\r",
    "\\",
    "#1",
    "NaN",
    " pad\t",
]
NAMES = [
    *TEXTS,
    "Café Yoga",
    "Cafe\u0301 Yoga",
    "long " * 900,
    *(f"Clinic {i}" for i in range(40)),
]
CITIES = [None, "", " ", "Duluth"]
CATEGORIES = [
    None,
    "",
    " ",
    "Yoga",
    "yoga ",
    "Yoga",
    "Yoga",
    "Étude",
    "Speech, Hearing",
]
PHONES = [
    None,
    "",
    " ",
    "n/a",
    "1-612-555-0100 x12",
    "(612) 555-0100",
    "112-555-0100",
    "+1 763 555 0199",
    "6125550",
]
WEBSITES = [
    None,
    "",
    "n/a",
    " HTTPS://WWW.A.EXAMPLE/x ",
    "a.example:80",
    "www.example",
    "www.www.b.example",
    "b..example",
]

RATINGS = [
    None,
    math.nan,
    math.inf,
    0.0,
    -1.0,
    87.0,
    2.99,
    3.0,
    3.5,
    3.79,
    3.8,
    3.8,
    4.5,
    4.9,
    5.0,
]
REVIEW_COUNTS = [None, 0, -3, 9, 10, 29, 30, 30, 100, 250, 2**63 - 1, -(2**63)]
SOURCES = ["google_places", "google_places", "town guide", "a/b=c%", "007"]

INVALID_COORDINATES = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "44,9",
    "1e999",
    "45d",
    "\t45",
    "45\n",
    "0x10",
    "91",
    "-93.2",
]
ANCHOR_POINTS = [
    (44.9778, -93.265),
    (44.9778, 266.735),
    (45.4843, -93.265),
    (10.0, 179.9995),
    (89.9995, 20.0),
    (0.0, 0.0),
]

MALFORMED_BODIES = [
    None,
    "",
    "{oops",
    "[]",
    "null",
    '"text"',
    "<html>",
    "{}",
    '{"places":[{"id":"x"}]} trailing',
]
SEARCH_BODIES = [
    '{"places":null}',
    '{"places":[]}',
    '{"places":"down"}',
    '{"places":{"id":"x"}}',
    '{"places":[null,{"id":"x"}]}',
    '{"places":[{},{"id":"x"}]}',
    '{"places":[7]}',
    '{"places":[[]]}',
    '{"places":[{"id":null}]}',
    '{"places":[{"id":""}]}',
    '{"places":[{"id":7}]}',
    '{"places":[{"location":{}}]}',
    '{"places":[{"id":"pl1","rating":"4.5"}]}',
    '{"places":[{"id":"pl1","rating":true}]}',
    '{"places":[{"id":"pl1","userRatingCount":30.0}]}',
    '{"places":[{"id":"pl2","rating":0,"userRatingCount":0}]}',
    '{\n "x": 1, "places" : [ {"rating": 45e-1, "id": "pl\\u0033", "displayName": "flat"} ]\n}\n',
]
DETAIL_BODIES = [
    '{"phone":""}',
    '{"postal_code":2134,"location":{"latitude":"45","longitude":-93}}',
    '{"street":"1 A St\\nFloor \\"2\\"","location":{"latitude":-93.2,"longitude":45}}',
    '{"website":7,"location":[]}',
]
STATUSES = [200] * 8 + [204, 299, 300, 429, 500, None]


def _random_point(pick: random.Random) -> tuple[str | None, str | None]:
    lat, lon = pick.choice(ANCHOR_POINTS)
    if pick.random() < 0.7:
        lat, lon = min(90.0, lat + pick.uniform(-0.003, 0.003)), lon + pick.uniform(
            -0.003, 0.003
        )
    formatted = [
        pick.choice(["{!r}", " {!r} ", "{:+.12E}"]).format(degrees)
        for degrees in (lat, lon)
    ]
    return tuple(
        pick.choice(INVALID_COORDINATES) if pick.random() < 0.2 else text
        for text in formatted
    )


def _random_search_body(pick: random.Random) -> str | None:
    if pick.random() < 0.45:
        return pick.choice(MALFORMED_BODIES + SEARCH_BODIES)
    places = [
        {
            "id": f"pl{pick.randrange(25)}",
            "displayName": {"text": pick.choice(NAMES)},
            "rating": pick.choice([None, 3, 3.8, 4.7]),
            "userRatingCount": pick.choice([None, 5, 30]),
            "location": {
                "latitude": pick.choice([45, 45.9, 95, None]),
                "longitude": -93.3,
            },
        }
        for _ in range(pick.randint(1, 3))
    ]
    return json.dumps({"places": places})


def _random_detail_body(pick: random.Random) -> str | None:
    if pick.random() < 0.35:
        return pick.choice(MALFORMED_BODIES + DETAIL_BODIES * 2)
    lat, lon = pick.choice(ANCHOR_POINTS)
    text_fields = {
        name: pick.choice(TEXTS)
        for name in ("formatted_address", "street", "city", "phone", "website")
    }
    return json.dumps(
        {
            **text_fields,
            "postal_code": "02134",
            "location": {"latitude": lat, "longitude": lon},
        }
    )


def _calls(pick: random.Random, keys: list[tuple[str, str]], make_body) -> list[tuple]:
    """Generate up to three API call records per key and run date, timestamped around midnight, plus duplicates."""
    calls = []
    for key, run_date in keys:
        for _ in range(pick.choice([0, 1, 1, 1, 2, 3])):
            offset = timedelta(
                hours=pick.randint(21, 27),
                microseconds=pick.choice([0, 0, 1, 599_999_999]),
            )
            called_at = datetime.fromisoformat(run_date).replace(tzinfo=UTC) + offset
            calls.append(
                (
                    key,
                    len(calls),
                    run_date,
                    called_at,
                    pick.choice(STATUSES),
                    pick.choice([None, 5, 80]),
                    make_body(pick),
                )
            )
    calls += pick.sample(calls, 20)
    return pick.sample(calls, len(calls))


def _make_polygon(*vertices: tuple[float, float]) -> list[dict]:
    return [{"lon": lon, "lat": lat} for lon, lat in vertices]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table except the archived files."""
    rng = random.Random(seed)
    choice = rng.choice

    providers, snapshot = [], []
    for run_date in RUN_DATES[1:]:
        snapshot = [row for row in snapshot if rng.random() < 0.8]
        while len(snapshot) < 110:
            snapshot.append(
                (
                    choice(PROVIDER_IDS),
                    choice(NAMES),
                    choice(CATEGORIES),
                    choice(WEBSITES),
                    choice(PHONES),
                    choice(CITIES),
                )
            )
        providers += [
            (*row, run_date) for row in [*snapshot, *snapshot[:3], (None,) * 6]
        ]

    history = []
    for _ in range(1500):
        run_date = choice(RUN_DATES)
        rating_date = (
            date.fromisoformat(run_date) - timedelta(choice([0, 0, 0, 1, 28, 45, -1]))
            if rng.random() < 0.95
            else None
        )
        label = choice([None, "", "a", "B"])
        place_id = choice([None, "", "pl1", "pl2", f"pl{rng.randrange(500)}"])
        history.append(
            (
                choice([*PROVIDER_IDS[:-5], "gone"]),
                choice(RATINGS),
                choice(REVIEW_COUNTS),
                label,
                place_id,
                rating_date,
                choice(SOURCES),
                run_date,
            )
        )

    locations = [
        (
            choice(PROVIDER_IDS),
            choice([None, "pl1", "pl2"]),
            choice(TEXTS),
            choice(TEXTS),
            choice(CITIES),
            "MN",
        )
        + (
            choice([None, "02134", "02134-1234", "021"]),
            *_random_point(rng),
            "places_details",
            choice(RUN_DATES[2:4]),
        )
        for _ in range(300)
    ]

    search_keys = {
        (f"{row[1] or ''} {row[5] or 'Minnesota'} MN".strip(), row[6])
        for row in providers
        if row[6] in RUN_DATES[3:]
    }
    detail_keys = [
        (f"pl{i}", run_date) for i in range(25) for run_date in RUN_DATES[3:]
    ]
    concave_polygon = _make_polygon(
        (-94, 44), (-93, 44), (-93, 46), (-93.265, 45), (-94, 46)
    )
    return {
        "provider_snapshots": providers,
        "fallback_providers": [
            ("seed1", 'Seed, "one"', "Yoga", None, ""),
            ("seed2", "Seed two", None, None, None),
        ],
        "rating_history": history + history[:100],
        "location_snapshots": locations + locations[:10],
        "search_responses": _calls(rng, sorted(search_keys), _random_search_body),
        "detail_responses": _calls(rng, detail_keys, _random_detail_body),
        "match_labels": [
            (rng.randrange(150), choice([True, True, False, None])) for _ in range(200)
        ],
        "market_centers": [
            (2, "Home", 44.9778, -93.265, 35.0),
            (1, "Twin", 44.9778, -93.265, 0.1),
            (3, "Date line", 10.0, -179.999, 5.0),
            (4, "Pole", 90.0, 0.0, 1.0),
            (5, "Nobody", -40.0, 60.0, 20.0),
        ],
        "postal_areas": [
            ("02134", "Notched", 1000, 44.9, -93.3, concave_polygon),
            (
                "01000",
                None,
                0,
                45.0,
                -93.2,
                _make_polygon(
                    (-93.265, 44.9778), (-93, 44.9778), (-93, 45), (-93.265, 45)
                ),
            ),
            (
                "99000",
                "Date line",
                None,
                10.0,
                -179.9,
                _make_polygon((-180, 9), (-179, 10), (-180, 11)),
            ),
        ],
    }
