"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    write_tables,
)
from tiermap.plans.directory import model, queries
from tiermap.plans.lookup.audit import shared_places
from tiermap.plans.ratings.series import compact_history
from tiermap.plans.refresh.views import publish_views, view_name
from tiermap.registry import named_queries
from tiermap.schemas import LISTING, TYPED_LOCATION
from tiermap.sources.catalog import materialize
from tiermap.sources.lake import Lake
from tiermap.sources.scratch import checkpoint
from tiermap.sources.tables import read_table
from tiermap.sql_text import load_sql

NUM_ROWS = 60_000
TIME_SERIES_QUERIES = [
    "daily_ratings",
    "tier_transitions",
    "review_growth",
    "rating_anomalies",
    "source_agreement",
]


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast joins and lower AQE thresholds so a few thousand rows count as a skewed partition."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def make_ids_df(spark, is_skewed):
    """Build rows with distinct provider IDs. If `is_skewed`, a third of the rows share one hot key."""
    return spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        "id", f"string(if({is_skewed} AND id % 3 = 0, 0, id)) AS provider_id"
    )


def map_through_views(providers, history, locations):
    spark = providers.sparkSession
    lake = Lake.at(spark, None)
    for name, df in {
        "providers": providers,
        "rating_history": history,
        "locations": locations,
    }.items():
        missing_columns = {
            column: F.lit("")
            for column in (*TYPED_LOCATION, "places_id")
            if column not in df.columns
        }
        materialize(df.withColumns(missing_columns), lake, "bronze", name)
    publish_views(spark, lake)
    return spark.table(view_name(lake, "provider_map_v"))


@pytest.mark.parametrize("build_map", [model.provider_map, map_through_views])
@pytest.mark.parametrize("hot_table", ["providers", "history", "locations"])
def test_map_distributes_hot_key_across_partitions(
    spark, as_if_large, hot_table, build_map
):
    detail_exprs = [
        f"md5(string(id)) AS {name}" for name in LISTING if name != "provider_id"
    ]
    providers = make_ids_df(spark, hot_table == "providers").selectExpr(
        "provider_id", *detail_exprs
    )
    history = make_ids_df(spark, hot_table == "history").selectExpr(
        "provider_id",
        "4D AS rating",
        "id AS reviews_count",
        "'feed' AS rating_source",
        "current_date() AS fetched_at",
    )
    locations = make_ids_df(spark, hot_table == "locations").selectExpr(
        "provider_id", "id / 1e4 AS lat", "sin(id) AS lon"
    )
    result = build_map(providers, history, locations)
    partition_sizes = [
        count
        for _, count in checkpoint(result)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert max(partition_sizes) < NUM_ROWS / 10
    assert ("skew=true" in get_executed_plan(result)) == (hot_table != "history")


@pytest.mark.parametrize(
    "name", ["tiered_directory", "provider_map", "provider_map_as_of"]
)
def test_salted_joins_match_reference_sql(
    spark, awkward_dir, configure, monkeypatch, name
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    monkeypatch.setattr("tiermap.operators.joins.HOT_JOIN_ROWS", 1)
    result = named_queries()[name](spark, awkward_dir)
    assert "_salt" in get_executed_plan(result)
    assert_matches_sql(result, awkward_dir, load_sql(name))


@pytest.mark.parametrize(
    ("name", "shuffles"), [("provider_map", 4), ("provider_map_as_of", 6)]
)
def test_map_without_skew_stays_within_shuffle_limit(
    spark, small_dir, as_if_large, name, shuffles
):
    plan = get_executed_plan(named_queries()[name](spark, small_dir))
    assert len(re.findall("Exchange hashpartitioning", plan)) <= shuffles


@pytest.mark.parametrize(
    "name",
    [
        "provider_map",
        "provider_map_as_of",
        "lookup_funnel",
        "match_audit",
        "coverage_gaps",
        "tier_mix_by_day",
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, small_dir, name):
    plan = get_executed_plan(named_queries()[name](spark, small_dir))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write the edge-case tables, skewed so that one provider has most of the rating history."""
    tables = generate_edge_case_tables()
    tables["rating_history"] += [
        ("hot", *row[1:]) for row in tables["rating_history"]
    ] * 20
    return write_tables(tmp_path_factory.mktemp("hot"), **tables)


@pytest.mark.parametrize(
    "name", [*TIME_SERIES_QUERIES, "provider_changes", "top_providers"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, hot_dir, name):
    result = named_queries()[name](spark, hot_dir)
    assert re.search("WindowGroupLimit .* Partial", get_executed_plan(result))
    assert_matches_sql(result, hot_dir, load_sql(name))


@pytest.mark.parametrize("name", TIME_SERIES_QUERIES)
def test_time_series_without_skew_shuffle_once_by_provider(spark, small_dir, name):
    plan = get_executed_plan(named_queries()[name](spark, small_dir))
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*provider_id", plan)) == 1


@pytest.mark.parametrize("providers", [1000, 4000])
def test_compact_history_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, providers
):
    monkeypatch.setattr("tiermap.operators.partitioning.ROWS_PER_TASK", 1000)
    history = spark.range(providers * 10).selectExpr(
        "string(id DIV 10) AS provider_id",
        "date_from_unix_date(int(id % 10)) AS fetched_at",
        "4D AS rating",
        "id % 10 DIV 5 AS reviews_count",
        "'feed' AS rating_source",
    )
    periods = checkpoint(compact_history(history))
    assert (
        max(
            days
            for _, days in periods.groupBy(F.spark_partition_id())
            .sum("day_count")
            .collect()
        )
        < 1500
    )
    assert_rows(
        periods.groupBy("reviews_count", "day_count").count(),
        [(0, 5, providers), (1, 5, providers)],
    )


@pytest.mark.parametrize("places", [1000, 4000])
def test_shared_places_partition_count_scales_with_input(spark, monkeypatch, places):
    monkeypatch.setattr("tiermap.operators.partitioning.ROWS_PER_TASK", 500)
    matches_expr = "stack(7, 1, 'a', 1, 'a', 2, 'a', 2, 'b', 3, 'b', 3, 'c', 4, 'd') AS (run, holder)"
    history = spark.range(places).selectExpr("id", matches_expr)
    history = history.selectExpr(
        "string(id) AS places_id",
        "'2025-01-0' || run AS run_date",
        "holder AS provider_id",
    )
    result = shared_places(history)
    shuffles = re.findall(
        r"Exchange hashpartitioning\(([^)]*), (\d+)\)", get_executed_plan(result)
    )
    assert (
        min(
            int(partitions)
            for keys, partitions in shuffles
            if re.search("run_date|provider_id", keys)
        )
        >= places * 7 / 500
    )
    assert_rows(
        result, [(str(place_id), 2, 2, "2025-01-02", 4) for place_id in range(places)]
    )


def test_map_prunes_unused_columns(spark, small_dir):
    plan = get_executed_plan(queries.provider_map(spark, small_dir))
    assert not re.search("places_id|formatted_address|city", plan)


def test_current_run_uses_partition_pruning(spark, small_dir, tmp_path):
    locations = read_table(spark, small_dir, "location_snapshots")
    locations.write.partitionBy("run_date").parquet(
        f"{tmp_path}/location_snapshots.parquet"
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*run_date#\d+ = ",
        get_executed_plan(queries.provider_geo(spark, tmp_path)),
    )
