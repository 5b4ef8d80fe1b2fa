"""Test generic operators against brute-force results, using low thresholds to exercise large-data code paths."""

import itertools
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, frame, collect_rows, measure_shuffle_bytes
from tiermap.operators.asof import with_next_event
from tiermap.operators.components import connected_components
from tiermap.operators.hot_keys import MAX_LISTED_KEYS, hot_key_condition
from tiermap.operators.medians import exact_median
from tiermap.operators.ranking import first_per_step, number_all, number_per_key
from tiermap.operators.similarity import Banding, find_similar_pairs

KEY_VALUE_SCHEMA = {"key": "string", "value": "double"}


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def skewed_rows():
    """Generate skewed rows: a hot key with many duplicates, a hot null key, and many small groups."""
    rng = random.Random(1)
    rows = [("hot", 5.0)] * 500 + [
        (rng.choice(["hot", None]), rng.uniform(0, 10)) for _ in range(1001)
    ]
    rows += [
        (f"k{rng.randrange(60)}", rng.choice([None, 1.0, rng.random()]))
        for _ in range(300)
    ]
    return rng.sample(rows, len(rows))


def grouped(rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return groups


@pytest.mark.parametrize("hot_key_rows", [3, 100, 10_000])
def test_number_per_key(spark, hot_key_rows):
    expected = [
        (key, value, row_number)
        for key, values in grouped(skewed_rows()).items()
        for row_number, value in enumerate(
            sorted(values, key=lambda value: -(value or -1)), 1
        )
    ]
    df = frame(spark, KEY_VALUE_SCHEMA, skewed_rows())
    assert_rows(
        number_per_key(df, ["key"], [F.desc("value")], "number", hot_key_rows), expected
    )


@pytest.mark.parametrize("hot_key_rows", [3, 100, 10_000])
def test_first_per_step(spark, hot_key_rows):
    keyed_rows = [
        ((key, None if value is None else int(value)), value)
        for key, value in skewed_rows()
    ]
    expected = [
        (key, None if step is None else max(values), step)
        for (key, step), values in grouped(keyed_rows).items()
    ]
    df = frame(spark, KEY_VALUE_SCHEMA, skewed_rows()).withColumn(
        "step", F.floor("value")
    )
    assert_rows(
        first_per_step(df, ["key"], ["step"], [F.desc("value")], hot_key_rows), expected
    )


def test_hot_key_condition_matches_only_hot_keys(spark):
    df = spark.range(60_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id % 300 END AS key"
    )
    assert_rows(
        df.filter(hot_key_condition(df, ["key"], 5000)).distinct(), [(None,), (-1,)]
    )
    assert hot_key_condition(df, ["key"], 50_000) is None


def test_hot_key_condition_matches_all_keys_above_max_listed_keys(spark):
    df = spark.range(2 * MAX_LISTED_KEYS + 3).selectExpr("id DIV 2 AS key")
    assert df.filter(~hot_key_condition(df, ["key"], 1)).isEmpty()


def test_number_all_distributes_duplicates_across_partitions(spark):
    numbered_df = number_all(
        frame(spark, KEY_VALUE_SCHEMA, [("same", 1.0)] * 800), ["value"], "number"
    )
    assert sorted(row.number for row in numbered_df.collect()) == list(range(1, 801))
    assert (
        max(
            count
            for _, count in numbered_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        <= 200
    )


@pytest.mark.parametrize("accuracy", [10, 100, 10_000])
def test_exact_median(spark, accuracy):
    groups = grouped(row for row in skewed_rows() if row[1] is not None)
    medians_df = exact_median(
        frame(spark, KEY_VALUE_SCHEMA, skewed_rows()),
        ["key"],
        "value",
        "median",
        accuracy,
    )
    assert_rows(
        medians_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


@pytest.mark.parametrize("chunk_edges", [1, 1000])
def test_connected_components_of_path_star_and_cycle_graphs(spark, chunk_edges):
    nodes = random.Random(2).sample(range(1000), 400)
    path = nodes[:300]
    star = nodes[300:390]
    cycle = nodes[390:]
    edges = [
        *itertools.pairwise(path),
        *((star[0], node) for node in star),
        *itertools.pairwise(cycle + cycle),
    ]
    components_df = connected_components(
        frame(spark, {"a": "bigint", "b": "bigint"}, edges), chunk_edges
    )
    assert_rows(
        components_df,
        [
            (node, min(group))
            for group in (path, star, cycle)
            for node in group
            if node != min(group)
        ],
    )


@pytest.mark.parametrize("slot_width", [1, 7, 1000])
def test_next_event(spark, slot_width):
    rng = random.Random(3)
    rows = [(rng.choice("aaabc"), rng.randrange(-50, 60)) for _ in range(300)]
    events = [(rng.choice("aaabd"), rng.randrange(-50, 50), i) for i in range(80)]
    expected = [
        (
            key,
            ts,
            min(
                (
                    (event_ts, i)
                    for event_key, event_ts, i in events
                    if event_key == key and event_ts >= ts
                ),
                default=[None],
            )[-1],
        )
        for key, ts in rows
    ]
    schema = {"key": "string", "at": "bigint"}
    events_df = frame(spark, schema | {"event_id": "bigint"}, events)
    joined_df = with_next_event(
        frame(spark, schema, rows), events_df, "key", slot_width
    )
    assert_rows(joined_df.select("key", "at", "event.event_id"), expected)


@pytest.mark.parametrize("tile_size", [5, 2000])
def test_similar_pairs(spark, tile_size):
    rng = random.Random(4)
    prefixes = [
        "".join(rng.choices("abcdefgh\U00020000", k=rng.choice([3, 20, 900])))
        for _ in range(30)
    ]
    texts = {
        prefix + suffix
        for prefix in prefixes
        for suffix in ("", "x", "xy", " physical therapy")
    }
    texts |= {
        "ab",
        "aaa",
        "aaaa",
        *(f"northern lakes physical therapy {i}" for i in range(40)),
    }
    ngrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in texts
        if len(text) > 2
    }
    scored = (
        (a, b, len(ngrams[a] & ngrams[b]) / len(ngrams[a] | ngrams[b]))
        for a in ngrams
        for b in ngrams
        if a < b
    )
    expected = {pair for pair in scored if pair[2] >= 0.75}

    df = frame(spark, {"text": "string"}, [(text,) for text in [*texts, *texts, None]])
    actual = collect_rows(find_similar_pairs(df, 0.75, tile_size=tile_size))
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.99 * len(expected) > 700


def test_similar_pairs_avoid_shuffling_text_per_pair(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    prefix = "".join(random.Random(6).choices("abcdefgh", k=600))
    texts = [f"{prefix} {i:03d}" for i in range(150)]
    pairs_df = find_similar_pairs(frame(spark, {"text": "string"}, zip(texts)), 0.75)
    expected = list(itertools.combinations(texts, 2))
    assert 0 < measure_shuffle_bytes(pairs_df) < len(expected) * len(prefix) / 2
    assert sorted(row[:2] for row in pairs_df.collect()) == expected


@pytest.mark.parametrize("text_count", [0, 10**4, 10**7, 10**10])
def test_banding_bounds_false_negative_rate_at_any_size(text_count):
    banding = Banding.fitting(text_count, 0.75, 0.002)
    assert (1 - 0.75**banding.rows) ** banding.bands <= 0.002
