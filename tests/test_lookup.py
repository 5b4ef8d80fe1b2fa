"""Tests for request building, response parsing, live API calls, and the ratings and details jobs."""

import json
import time
from datetime import date
from itertools import accumulate

import pytest
from pyspark.errors import PythonException

from tests.support import assert_matches_sql, assert_rows, frame
from tiermap.plans.lookup import queries
from tiermap.plans.lookup.enrich import lookup
from tiermap.plans.lookup.jobs import run_details_job, run_ratings_job
from tiermap.plans.lookup.requests import search_requests
from tiermap.plans.lookup.responses import top_match
from tiermap.schemas import PROVIDER_FILE, string_columns
from tiermap.sources.places import CallLimits, LiveService
from tiermap.sql_text import expand_sql

RUN_DATE = "2025-01-02"
# Dummy key for tests; not a real credential.
ACCESS_KEY = "made-up-access-key"


def make_requests_df(spark, texts):
    return frame(
        spark,
        string_columns("text_query", "request_body"),
        [(text, text) for text in texts],
    )


def test_search_text(spark):
    cases = {
        ("Acme Clinic", "Duluth"): "Acme Clinic Duluth MN",
        ("Acme Clinic", ""): "Acme Clinic Minnesota MN",
        (None, None): "Minnesota MN",
        ("\t\xa0Acme", "Duluth"): "Acme Duluth MN",
        ("Acme", " "): "Acme   MN",
    }
    providers_df = frame(
        spark,
        PROVIDER_FILE,
        [{"display_name": name, "city": city} for name, city in cases],
    )
    assert [row.text_query for row in search_requests(providers_df).collect()] == list(
        cases.values()
    )


def test_request_bodies(spark, awkward_dir):
    requests_df = queries.search_requests(spark, awkward_dir)
    expected_sql = "SELECT provider_id, text_query FROM {{search_texts}} QUALIFY run_date = max(run_date) OVER ()"
    assert_matches_sql(
        requests_df.drop("request_body"), awkward_dir, expand_sql(expected_sql)
    )
    circle = {"center": {"latitude": 44.9778, "longitude": -93.265}, "radius": 50000}
    for row in requests_df.collect():
        assert json.loads(row.request_body) == {
            "textQuery": row.text_query,
            "locationBias": {"circle": circle},
        }


def test_top_match_uses_only_first_candidate(spark):
    no_match = ("no_match", None, None, None)
    error = ("error", None, None, None)
    cases = {
        (200, '{"places":[{"id":"a","rating":3.2,"userRatingCount":8},{"id":7}]}'): (
            "matched",
            "a",
            3.2,
            8,
        ),
        (200, '{"places":[{"id":"a"}]}'): ("matched", "a", None, None),
        (200, '{"places":[{"id":"a","rating":0,"userRatingCount":0}]}'): (
            "matched",
            "a",
            0.0,
            0,
        ),
        (200, '{"places":[{"location":{}}]}'): ("matched", None, None, None),
        (200, '{"places":[{"id":"a"},{"id":"b","id":"c"}]}'): (
            "matched",
            "a",
            None,
            None,
        ),
        (
            200,
            r'{"places":1,"x":{"y":"\"y\":,","y":[]},"places":[{"id":7, "id" :"a"}]}',
        ): ("matched", "a", None, None),
        (200, '{"places":oops,"places":[{"id":"a"}]}'): error,
        (200, "{}"): no_match,
        (200, '{"places":[]}'): no_match,
        (200, '{"places":null}'): no_match,
        (200, '{"places":[{},{"id":"b"}]}'): no_match,
        (200, '{"places":[null]}'): no_match,
        (200, '{"places":[{"id":"a","rating":"4"}]}'): error,
        (200, '{"places":[{"id":"a"}]}]'): error,
        (200, '{"places":[{"id":"a"}]},{}'): error,
        (200, "{oops"): error,
        (200, "[]"): error,
        (200, ""): error,
        (429, '{"places":[{"id":"a"}]}'): error,
        (None, None): error,
    }
    parsed_df = top_match(
        frame(spark, {"http_status": "int", "body": "string"}, cases)
    ).drop("detail")
    assert_rows(
        parsed_df, [(*response, *outcome) for response, outcome in cases.items()]
    )


@pytest.mark.parametrize("key", [None, ""])
def test_missing_key_fails_before_any_call(tmp_path, key):
    with pytest.raises(ValueError, match="access key"):
        LiveService(str(tmp_path), key, pytest.fail)


def test_deduplicates_requests_and_records_failures(spark, tmp_path):
    call_log = tmp_path / "calls.txt"

    def fetch(request, access_key, timeout_s):
        with open(call_log, "a") as log_file:
            log_file.write(request + "\n")
        if request == "hangs":
            time.sleep(3 * timeout_s)
        if request == "breaks":
            raise ConnectionError(f"refused for {access_key}")
        return 200, request.upper()

    service = LiveService(
        f"{tmp_path}/log", ACCESS_KEY, fetch, limits=CallLimits(tasks=2, timeout_s=1)
    )
    responses_df = lookup(
        make_requests_df(spark, ["a", "a", "hangs", "breaks"]), service, RUN_DATE
    ).drop("request_body")
    for _ in range(2):
        assert_rows(
            responses_df,
            [
                ("a", 200, "A"),
                ("a", 200, "A"),
                ("hangs", None, None),
                ("breaks", None, None),
            ],
        )
    stored_df = service.search(
        make_requests_df(spark, ["a", "breaks", "new"]), RUN_DATE
    )

    assert sorted(call_log.read_text().split()) == ["a", "breaks", "hangs", "new"]
    assert {row.failure for row in stored_df.collect()} == {
        None,
        "TimeoutError",
        "ConnectionError",
    }
    assert ACCESS_KEY not in f"{stored_df.collect()} {service}"


def test_retry_after_crash_repeats_only_failed_batch(spark, tmp_path):
    call_log = tmp_path / "calls.txt"

    def fetch(request, access_key, timeout_s):
        with open(call_log, "a") as log_file:
            log_file.write(request + "\n")
        # Simulate a cluster failure: a non-integer status cannot be stored, so the whole write fails.
        return "crash" if len(call_log.read_text().split()) == 70 else 200, request

    texts = [str(i) for i in range(80)]
    limits = CallLimits(tasks=1, calls_per_task=1, calls_per_wave=20)
    service = LiveService(f"{tmp_path}/log", ACCESS_KEY, fetch, limits=limits)
    with pytest.raises(PythonException):
        service.search(make_requests_df(spark, texts), RUN_DATE)
    stored_df = service.search(make_requests_df(spark, texts), RUN_DATE)
    assert_rows(stored_df.select("text_query", "body"), zip(texts, texts))
    assert (
        len(texts)
        < len(call_log.read_text().split())
        <= len(texts) + 1.5 * limits.calls_per_wave
    )


def test_limits_concurrent_calls(spark, tmp_path):
    def fetch(request, access_key, timeout_s):
        start_time = time.time()
        time.sleep(0.05)
        return 200, json.dumps([start_time, time.time()])

    service = LiveService(
        str(tmp_path), ACCESS_KEY, fetch, limits=CallLimits(tasks=2, calls_per_task=2)
    )
    intervals = [
        json.loads(row.body)
        for row in service.search(
            make_requests_df(spark, map(str, range(60))), RUN_DATE
        ).collect()
    ]
    assert (
        2
        <= max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 4
    )


def test_requests_queued_behind_stalled_calls_are_sent_exactly_once(spark, tmp_path):
    call_log = tmp_path / "calls.txt"

    def fetch(request, access_key, timeout_s):
        with open(call_log, "a", buffering=1) as log_file:
            log_file.write(f"1 {request}\n")
            if f"1 {request}" in call_log.read_text().splitlines()[:2]:
                time.sleep(3 * timeout_s)
            log_file.write(f"-1 {request}\n")
        return 200, request

    texts = [str(i) for i in range(24)]
    limits = CallLimits(tasks=1, calls_per_task=2, timeout_s=1)
    stored_df = LiveService(f"{tmp_path}/log", ACCESS_KEY, fetch, limits=limits).search(
        make_requests_df(spark, texts), RUN_DATE
    )
    events = [line.split() for line in call_log.read_text().splitlines()]
    assert sorted(text for delta, text in events if delta == "1") == sorted(texts)
    assert max(accumulate(int(delta) for delta, _ in events)) == 2
    assert_rows(stored_df.groupBy("failure").count(), [(None, 22), ("TimeoutError", 2)])


def test_stall_timeout_fails_batch_without_logging_unsent_requests(spark, tmp_path):
    limits = CallLimits(tasks=1, calls_per_task=1, timeout_s=0.1, stall_s=0.3)
    stalled_service = LiveService(
        str(tmp_path), ACCESS_KEY, lambda *args: time.sleep(5), limits=limits
    )
    with pytest.raises(PythonException, match="No call has returned"):
        stalled_service.search(make_requests_df(spark, "abc"), RUN_DATE)
    stored_df = LiveService(str(tmp_path), ACCESS_KEY, lambda *args: (200, "")).search(
        make_requests_df(spark, "abc"), RUN_DATE
    )
    assert_rows(stored_df.select("http_status"), [(200,)] * 3)


def test_ratings_and_details_jobs_with_live_service(spark, tmp_path):
    def fetch_search(request, access_key, timeout_s):
        is_match = json.loads(request)["textQuery"] == "Acme, Inc Minnesota MN"
        return 200, '{"places":[{"id":"pl1","rating":4.5}]}' if is_match else "{}"

    def fetch_details(places_id, access_key, timeout_s):
        return (
            200,
            '{"postal_code":"02134","location":{"latitude":45,"longitude":-93.5}}',
        )

    (tmp_path / "providers.csv").write_text(
        'display_name,provider_id\n"Acme, Inc",p1\nUnknown,p2\n'
    )
    service = LiveService(f"{tmp_path}/log", ACCESS_KEY, fetch_search, fetch_details)
    ratings_df = run_ratings_job(
        spark, f"{tmp_path}/providers.csv", str(tmp_path), RUN_DATE, service
    )
    assert_rows(
        ratings_df, [("p1", 4.5, None, "google_places_v1", "pl1", date(2025, 1, 2))]
    )
    assert (tmp_path / RUN_DATE / "ratings.csv").read_text().splitlines()[
        1
    ] == f"p1,4.5,,google_places_v1,pl1,{RUN_DATE}"
    assert_rows(
        spark.read.parquet(f"{tmp_path}/{RUN_DATE}/search_rejects").drop("detail"),
        [("p2", "Unknown", "no_match")],
    )

    locations_df = run_details_job(
        spark, f"{tmp_path}/{RUN_DATE}", f"{tmp_path}/locations", RUN_DATE, service
    )
    assert_rows(
        locations_df,
        [
            (
                "p1",
                "pl1",
                None,
                None,
                None,
                None,
                "02134",
                45.0,
                -93.5,
                "places_details",
                RUN_DATE,
            )
        ],
    )


@pytest.mark.parametrize("single_file", [True, False])
def test_ratings_file_is_header_only_when_nothing_matches(spark, tmp_path, single_file):
    (tmp_path / "providers.csv").write_text("provider_id\np1\n")
    service = LiveService(f"{tmp_path}/log", ACCESS_KEY, lambda *args: (500, ""))
    run_ratings_job(
        spark,
        f"{tmp_path}/providers.csv",
        str(tmp_path),
        RUN_DATE,
        service,
        single_file=single_file,
    )
    contents = [
        path.read_text()
        for path in (tmp_path / RUN_DATE).glob(
            "ratings.csv" if single_file else "*/*.csv"
        )
    ]
    assert contents == [
        "provider_id,rating,reviews_count,rating_source,places_id,fetched_at\n"
    ]
