"""Tests for the CLI commands, run in-process with the test Spark session."""

import json

import pytest

from tests.support import assert_matches_sql, assert_rows, collect_rows, write_tables
from tiermap.cli import main
from tiermap.commands import ACCESS_KEY_ENV_VAR
from tiermap.errors import DataQualityError
from tiermap.operators.runs import current_run_date
from tiermap.plans.directory import incremental, versions
from tiermap.plans.inputs import current_providers
from tiermap.schemas import LOCATION_FILE, PROVIDER_FILE
from tiermap.sources.csv_tables import land_partition, scan_partitioned, write_csv
from tiermap.sources.tables import empty_table, read_table
from tiermap.sql_text import load_sql
from tiermap.streaming.ratings import LatestRatings
from tiermap.streaming.replay import deliver

FETCHERS = """
def fetch_search(request, access_key, timeout_s):
    return 200, '{"places":[{"id":"pl1","rating":3.6,"userRatingCount":50}]}'


def fetch_details(places_id, access_key, timeout_s):
    return 404, ""
"""


def run(*args):
    main([str(arg) for arg in args])


def test_refresh_with_live_fetchers(spark, tmp_path, monkeypatch, capsys):
    (tmp_path / "my_fetchers.py").write_text(FETCHERS)
    (tmp_path / "seed.csv").write_text("provider_id,display_name\ns1,Seed\n")
    monkeypatch.syspath_prepend(tmp_path)
    command = [
        "refresh",
        "--lake",
        tmp_path / "lake",
        "--name",
        "cli_live",
        "--fetchers",
        "my_fetchers",
    ]

    monkeypatch.delenv(ACCESS_KEY_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="access key"):
        run(*command)
    # Dummy access key; the stub fetchers above ignore it.
    monkeypatch.setenv(ACCESS_KEY_ENV_VAR, "made-up")
    with pytest.raises(FileNotFoundError, match="no seed"):
        run(*command, "2025-01-06")
    assert not (tmp_path / "lake").exists()

    run(*command, "--seed", tmp_path / "seed.csv", "--rules", '{"gold_rating": 3.5}')
    report = json.loads(capsys.readouterr().out)
    assert (report["map_rows"], report["failed_details"]) == (1, 1)
    with open(report["export_path"]) as export_file:
        assert export_file.read().splitlines()[1] == "s1,Seed,,,,3.6,50,Gold,,,,false"

    statement = (
        "FROM reopened_gold.provider_map_v UNION ALL FROM reopened_gold.provider_map"
    )
    run(
        "sql",
        statement,
        "--lake",
        tmp_path / "lake",
        "--name",
        "reopened",
        "--save",
        tmp_path / "both",
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/both").select("provider_id", "rating"),
        [("s1", 3.6)] * 2,
    )


def test_imported_lake_is_refreshed_and_republished_with_new_rules(
    spark, small_dir, tmp_path, capsys
):
    lake_args = ["--lake", tmp_path, "--name", "cli_stages"]
    run("import-tables", *lake_args, "--data", small_dir)
    run_date = json.loads(capsys.readouterr().out)["run_date"]
    with pytest.raises(DataQualityError, match="at least 1000000"):
        run(
            "refresh",
            run_date,
            *lake_args,
            "--logs",
            small_dir,
            "--min-rows",
            1_000_000,
        )
    assert not (tmp_path / "exports").exists()

    def read_bronze_locations():
        return collect_rows(
            scan_partitioned(spark, f"{tmp_path}/bronze/locations", LOCATION_FILE)
        )

    refreshed_rows = read_bronze_locations()
    land_partition(
        empty_table(spark, LOCATION_FILE),
        f"{tmp_path}/bronze/locations",
        "places_details",
        run_date,
    )
    run(
        "details",
        tmp_path / "data" / "bronze" / run_date,
        run_date,
        *lake_args,
        "--logs",
        small_dir,
    )
    assert_rows(read_bronze_locations(), refreshed_rows)

    run("load-locations", run_date, *lake_args)
    run("publish", run_date, *lake_args)
    assert_matches_sql(
        spark.table("cli_stages_gold.provider_map"),
        small_dir,
        load_sql("daily_refresh"),
    )
    run("publish", run_date, *lake_args, "--rules", '{"gold_rating": 1000}')
    assert (
        ",Gold,"
        not in (
            tmp_path / "exports" / "provider_directory" / run_date / "provider_map.csv"
        ).read_text()
    )


@pytest.mark.parametrize(
    ("name", "open_table"),
    [
        ("latest_ratings", incremental.latest_ratings_table),
        ("known_locations", incremental.known_locations_table),
        ("provider_versions", versions.version_table),
    ],
)
def test_merge_applies_single_run_and_rejects_unknown_run(
    spark, tmp_path, name, open_table
):
    rows = [
        {
            "provider_id": f"p{day}",
            "lat": "1",
            "lon": "2",
            "run_date": f"2025-01-0{day}",
        }
        for day in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path, rating_history=rows, location_snapshots=rows, provider_snapshots=rows
    )
    path_args = ["--data", data_dir, "--folder", tmp_path / "table"]
    run("merge", name, "2025-01-01", *path_args)
    with pytest.raises(SystemExit, match="no run 2025-01-03"):
        run("merge", name, "2025-01-03", *path_args)
    assert_rows(
        open_table(spark, f"{tmp_path}/table").read().select("provider_id"), [("p1",)]
    )


def test_standalone_job_and_scan_commands(spark, small_dir, tmp_path):
    providers_df = current_providers(spark, small_dir)
    run_date = current_run_date(providers_df)
    write_csv(providers_df, f"{tmp_path}/providers", PROVIDER_FILE)
    lake_args = ["--lake", tmp_path, "--name", "cli_jobs"]
    run("ratings", tmp_path / "providers", tmp_path, run_date, "--logs", small_dir)
    run("details", tmp_path / run_date, run_date, *lake_args, "--logs", small_dir)
    run("backfill", run_date, *lake_args, "--data", small_dir)
    for dataset in ("locations", "ratings"):
        run(
            "scan", dataset, tmp_path / "bronze" / dataset, "--save", tmp_path / dataset
        )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/locations"),
        small_dir,
        load_sql("fetch_locations"),
    )
    backfilled_df = spark.read.parquet(f"{tmp_path}/ratings").drop("source", "run_date")
    assert_matches_sql(backfilled_df, small_dir, load_sql("fetch_ratings"))


def test_stream_command(spark, small_dir, tmp_path):
    job = LatestRatings(spark, f"{tmp_path}/inbox", f"{tmp_path}/job")
    deliver(
        read_table(spark, small_dir, "rating_history"),
        job.inbox,
        "rating_history",
        "all",
    )
    run("stream", "latest_ratings", "--inbox", job.inbox, "--folder", job.folder)
    assert_matches_sql(job.result(), small_dir, load_sql("latest_ratings"))


def test_query_command(spark, small_dir, tmp_path):
    run("query", "top_providers", "--data", small_dir, "--save", tmp_path / "top")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/top"), small_dir, load_sql("top_providers")
    )
    with pytest.raises(SystemExit, match="--save"):
        run("query", "top_providers", "--data", small_dir, "--output", tmp_path)
