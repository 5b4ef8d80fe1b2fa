"""Tests for releases, migrations, purges and rebuilds, including failure recovery and idempotency."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    frame,
    collect_rows,
    write_tables,
)
from tests.test_archives import parse_archived_files
from tiermap.cli import main
from tiermap.config import RATINGS_SOURCE
from tiermap.errors import DataQualityError
from tiermap.plans.inputs import recorded_service
from tiermap.plans.quality.queries import scan_provider_files, scan_rating_files
from tiermap.plans.refresh import daily, export, landing, views
from tiermap.plans.upkeep.migration import migrate_table
from tiermap.plans.upkeep.purge import purge_delisted
from tiermap.plans.upkeep.queries import rebuild_from_archive
from tiermap.schemas import RATING_FILE, TABLES, string_columns
from tiermap.sources.catalog import table_storage
from tiermap.sources.datasets import Dataset, get_ratings_dataset
from tiermap.sources.lake import Lake
from tiermap.sources.tables import read_table
from tiermap.sql_text import expand_sql, load_sql

ID_SCHEMA = string_columns("provider_id")
ONE = "2025-01-01"
TWO = "2025-01-02"
THREE = "2025-01-03"


def write_dataset(spark, dataset, rows):
    dataset.replace_partitions(frame(spark, dataset.columns, rows))
    return dataset


def get_part_file_mtimes(base_dir):
    return {path: path.stat().st_mtime_ns for path in Path(base_dir).rglob("part-*")}


def test_serve_publishes_map_as_of_past_date(spark, small_dir, tmp_path):
    run_date = min(
        pq.read_table(f"{small_dir}/provider_snapshots.parquet")["run_date"].to_pylist()
    )
    main(
        [
            "serve",
            run_date,
            "--lake",
            str(tmp_path),
            "--name",
            "past",
            "--data",
            small_dir,
        ]
    )
    as_of_sql = f"SELECT * EXCLUDE (as_of) FROM {{{{provider_map_as_of}}}} WHERE as_of = '{run_date}'"
    assert_matches_sql(
        spark.table("past_gold.provider_map"), small_dir, expand_sql(as_of_sql)
    )


def test_migration_validates_copy_and_is_idempotent(spark, tmp_path):
    rows = [("p1", "a/b", ONE), ("p1", "a/b", ONE), ("p2", "feed", TWO)]
    write_dataset(spark, Dataset(f"{tmp_path}/old files", ID_SCHEMA), rows).register(
        spark, "moving"
    )
    spark.sql("CREATE VIEW moving_v AS SELECT * FROM moving")
    old_mtimes = get_part_file_mtimes(tmp_path)

    write_dataset(
        spark,
        Dataset(f"{tmp_path}/used", ID_SCHEMA, "parquet"),
        [("stray", "feed", THREE)],
    )
    with pytest.raises(DataQualityError, match=THREE):
        migrate_table(spark, "moving", f"{tmp_path}/used")
    with pytest.raises(ValueError, match="overlaps"):
        migrate_table(spark, "moving", f"{tmp_path}/old files")
    assert table_storage(spark, "moving")[1] == "csv"

    write_dataset(
        spark,
        migrate_table(spark, "moving", f"{tmp_path}/new files"),
        [("p3", "feed", THREE)],
    )
    new_mtimes = get_part_file_mtimes(tmp_path)
    main(["migrate", "moving", f"{tmp_path}/new files"])
    assert_rows(spark.table("moving_v"), [*rows, ("p3", "feed", THREE)])
    assert (
        old_mtimes.items()
        < get_part_file_mtimes(tmp_path).items()
        == new_mtimes.items()
    )


def test_daily_refresh_uses_migrated_ratings_table(spark, small_dir, tmp_path):
    lake = Lake(f"{tmp_path}/lake", "migrated")
    service = recorded_service(spark, small_dir)
    snapshots, history = (
        read_table(spark, small_dir, name)
        for name in ("provider_snapshots", "rating_history")
    )
    run_date = landing.prepare_lake(lake, snapshots, history)
    old_mtimes = get_part_file_mtimes(lake.ratings)

    main(
        [
            "migrate",
            "migrated_bronze.ratings",
            f"{tmp_path}/new",
            "--lake",
            lake.root,
            "--name",
            lake.name,
        ]
    )
    daily.run_daily_refresh(spark, lake, service, run_date)
    for map_df in (
        export.read_export(spark, lake, run_date),
        spark.table(views.view_name(lake, "provider_map_v")),
    ):
        assert_matches_sql(map_df, small_dir, load_sql("daily_refresh"))
    assert table_storage(spark, "migrated_bronze.ratings") == (
        f"file:{tmp_path}/new",
        "parquet",
    )
    assert get_part_file_mtimes(lake.ratings) == old_mtimes

    expected_locations = collect_rows(spark.table("migrated_bronze.locations"))
    assert_rows(
        landing.backfill_locations(spark, lake, service, [run_date]), expected_locations
    )


def test_published_views_stay_current_across_migrations(spark, tmp_path):
    lake = Lake(f"{tmp_path}/lake", "restless")
    table = "restless_bronze.ratings"
    daily.open_lake(spark, lake)
    for day, file_format in ((ONE, "parquet"), (TWO, "csv")):
        migrate_table(spark, table, f"{tmp_path}/as {file_format}/", file_format)
        assert get_ratings_dataset(spark, lake).file_format == file_format
        landing.land_ratings(
            frame(spark, RATING_FILE, [(day, 4.0, 9, "", None, None)]),
            lake,
            RATINGS_SOURCE,
            day,
        )
        latest_df = spark.table(views.view_name(lake, "ratings_latest_v")).select(
            "provider_id", "rating_source"
        )
        assert_rows(latest_df, {(ONE, None), (day, None)})
    with pytest.raises(ValueError, match="given up"):
        migrate_table(spark, table, lake.ratings, "csv")


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_purge_interrupted_between_delete_and_write_loses_no_data(
    spark, tmp_path, monkeypatch, file_format
):
    providers = [("left", ONE), ("stays", ONE), ("stays", THREE), ("pauses", TWO)]
    retained_ratings = [("stays", "a", ONE), ("LEFT", "a", ONE), ("pauses", "b", ONE)]
    snapshots = write_dataset(
        spark,
        Dataset(f"{tmp_path}/providers", ID_SCHEMA, file_format, ["run_date"]),
        providers,
    )
    ratings = Dataset(f"{tmp_path}/ratings", ID_SCHEMA, file_format)
    write_dataset(
        spark,
        ratings,
        [*retained_ratings, ("left", "a", ONE), ("left", "a", TWO), ("left", "a", TWO)],
    )
    old_mtimes = get_part_file_mtimes(tmp_path / "ratings" / "source=b")
    original_replace = Dataset.replace_partitions

    def fail_after_delete(dataset, df, emptied):
        original_replace(dataset, df.limit(0), [("a", ONE)])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Dataset, "replace_partitions", fail_after_delete)
        purge_delisted(spark, snapshots, {"ratings": ratings})
    purge_delisted(spark, snapshots, {"ratings": ratings})

    assert_rows(ratings.read(spark), retained_ratings)
    assert_rows(snapshots.read(spark), providers[1:])
    assert get_part_file_mtimes(tmp_path / "ratings" / "source=b") == old_mtimes
    assert (
        purge_delisted(spark, snapshots, {"ratings": ratings})
        .filter("deleted_rows > 0")
        .isEmpty()
    )


def test_rebuild_from_archive_matches_provider_map_sql(spark, small_dir, tmp_path):
    providers = collect_rows(
        scan_provider_files(spark, small_dir).select(*TABLES["provider_snapshots"])
    )
    latest_run_date = max(row[-1] for row in providers)
    locations = [
        (*(field or None for field in record[:-1]), latest_run_date)
        for path, _, records in parse_archived_files(small_dir, "locations")
        for record in records
        if latest_run_date in path and len(record) == 11
    ]
    history = collect_rows(scan_rating_files(spark, small_dir))
    tables = write_tables(
        tmp_path,
        provider_snapshots=providers,
        rating_history=history,
        location_snapshots=locations,
    )
    assert_matches_sql(
        rebuild_from_archive(spark, small_dir), tables, load_sql("provider_map")
    )

    for file in pq.read_table(f"{small_dir}/csv_files.parquet").to_pylist():
        path = tmp_path / "archive" / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_text"].encode())
    main(
        [
            "rebuild",
            f"{tmp_path}/archive",
            "--lake",
            f"{tmp_path}/lake",
            "--name",
            "rebuilt",
        ]
    )
    assert_matches_sql(
        spark.table("rebuilt_gold.provider_map_v"), tables, load_sql("provider_map")
    )
    with pytest.raises(SystemExit, match="another folder"):
        main(["rebuild", f"{tmp_path}/archive", "--lake", f"{tmp_path}/archive/"])
