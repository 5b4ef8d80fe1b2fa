"""Tests for keyed tables, incremental merges and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_rows, get_executed_plan, frame
from tiermap.operators.runs import filter_by_run_date, run_dates
from tiermap.plans.directory import incremental, versions
from tiermap.sources.keyed_table import KeyedTable
from tiermap.sources.scratch import create_scratch_folder
from tiermap.sources.tables import read_table
from tiermap.sql_text import load_sql

KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}


def test_upserts_are_merged_on_read_and_compacted(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "odd [name]"), KEY_VALUE_SCHEMA, ["key"], max_upserts=2
    )
    assert not table.exists() and table.read().collect() == []
    expected = {}
    for value, keys in enumerate([("a", None), ("b", None), (), ("a",), ("c", None)]):
        table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(key, value) for key in keys]))
        expected |= dict.fromkeys(keys, value)
        assert_rows(table.read(), expected.items())
    assert [int(folder[-10:]) for folder in table.superseded_folders()] == [1, 2, 3]


def test_uncommitted_writes_are_not_visible(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.replace(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().withColumn(
                "value", F.expr("int(raise_error('stopped at ' || key))")
            )
        )
    # Simulate a writer that crashed after writing its data files but before writing the commit marker.
    frame(spark, KEY_VALUE_SCHEMA, [("half", 0)]).write.mode("overwrite").parquet(
        f"{tmp_path}/version=0000000002"
    )
    assert_rows(table.read(), [("a", 1)])
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_bucketed_table_reads_only_requested_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], bucket_by="key")
    table.replace(frame(spark, KEY_VALUE_SCHEMA, [(str(i), 0) for i in range(300)]))
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [("7", 1), ("8", 1), (None, 1)]))
    result = table.read_buckets_of(
        frame(spark, KEY_VALUE_SCHEMA, [("6",), ("7",), (None,)])
    )
    assert_rows(result, [("6", 0), ("7", 1), (None, 1)])
    assert "PushedFilters: [In(_bucket" in get_executed_plan(result)
    assert table.read_buckets_of(frame(spark, KEY_VALUE_SCHEMA, [])).isEmpty()


def test_merge_locations_writes_only_changed_rows(spark, tmp_path):
    def make_snapshot(day, provider_ids):
        rows = [
            {
                "provider_id": provider_id,
                "lat": "1",
                "lon": "2",
                "run_date": f"2025-01-0{day}",
            }
            for provider_id in provider_ids
        ]
        return frame(spark, "location_snapshots", rows)

    table = incremental.known_locations_table(spark, str(tmp_path))
    for snapshot in (
        make_snapshot(1, "abcd"),
        make_snapshot(2, "de"),
        make_snapshot(2, "de"),
    ):
        incremental.merge_locations(table, snapshot)
    assert_rows(
        spark.read.parquet(str(tmp_path)).groupBy("version").count(), [(1, 4), (2, 2)]
    )


def test_merge_ratings_is_order_independent(spark, awkward_dir, tmp_path):
    history = read_table(spark, awkward_dir, "rating_history")
    table = incremental.latest_ratings_table(spark, str(tmp_path))
    dates = run_dates(history)
    for run_date in [*reversed(dates), dates[1]]:
        incremental.merge_ratings(table, filter_by_run_date(history, run_date))
    assert_matches_sql(table.read(), awkward_dir, load_sql("upsert_latest_ratings"))


def test_merge_locations_is_idempotent(spark, awkward_dir, tmp_path):
    snapshots = read_table(spark, awkward_dir, "location_snapshots")
    table = incremental.known_locations_table(spark, str(tmp_path))
    dates = run_dates(snapshots)
    for run_date in [*dates, *reversed(dates)]:
        incremental.merge_locations(table, filter_by_run_date(snapshots, run_date))
    assert_matches_sql(
        incremental.known_locations(table, dates[-1]),
        awkward_dir,
        load_sql("upsert_known_locations"),
    )


def test_merge_snapshot_builds_all_versions_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    snapshots = read_table(spark, awkward_dir, "provider_snapshots")
    table = versions.version_table(spark, str(tmp_path))
    dates = run_dates(snapshots)
    for run_date in [*dates, dates[-1], dates[0]]:
        versions.merge_snapshot(
            table, filter_by_run_date(snapshots, run_date), run_date
        )
    assert_matches_sql(table.read(), awkward_dir, load_sql("provider_versions"))


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and second.startswith(checkpoint_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")
