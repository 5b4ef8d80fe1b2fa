"""Tests for slot-based sharding: load balancing, row positions and slot map versioning."""

from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    read_rows,
    records,
    write_corpus,
)
from tests.support import assert_rows
from tiermap.llm import queries
from tiermap.llm.sharding import (
    SlotMapStore,
    assign_shards,
    rebalance_slots,
    assign_shard_positions,
    rebalance,
    record_size,
    write_shards,
)

KEYS = ["doc_id", "text"]


def group_by_shard(rows, column):
    values_by_shard = defaultdict(list)
    for row in rows:
        values_by_shard[row["shard"]].append(row[column])
    return values_by_shard


def assert_contiguous_positions(rows, column):
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in group_by_shard(rows, column).values()
    )


@pytest.mark.parametrize("n_shards", [15, 17, 32])
def test_resharding_minimizes_data_movement(n_shards):
    slot_bytes = np.random.default_rng(0).integers(0, 1000, 4096)
    before = np.array(rebalance_slots([-1] * 4096, slot_bytes, 16, 0.01))
    after = np.array(rebalance_slots(before, slot_bytes, n_shards, 0.01))
    shard_bytes = np.bincount(after, slot_bytes)
    assert (
        len(shard_bytes) == n_shards
        and np.ptp(shard_bytes) <= 0.01 * shard_bytes.mean()
    )
    assert slot_bytes[before != after].sum() <= 1.05 * slot_bytes.sum() * abs(
        n_shards - 16
    ) / max(n_shards, 16)


def test_oversized_slot_gets_dedicated_shard():
    slot_bytes = np.array([10_000, *[10] * 99])
    shards = rebalance_slots([0] * 100, slot_bytes, 4, 0.001)
    assert sorted(np.bincount(shards, slot_bytes)) == [330, 330, 330, 10_000]


def test_new_version_is_saved_only_when_slot_map_changes(spark, tmp_path):
    docs_df = documents(
        spark,
        [
            (doc_id, "x" * (doc_id % 50) if doc_id % 3 else "a copy")
            for doc_id in range(3000)
        ],
    )
    store = SlotMapStore(spark, str(tmp_path / "map [1]"))
    initial_map, unchanged_map, expanded_map = (
        rebalance(docs_df, store, n_shards, KEYS, record_size())
        for n_shards in (4, 4, 5)
    )
    assert (
        initial_map == unchanged_map == store.load(1)
        and expanded_map == store.load(2)
        and store.versions() == [1, 2]
    )
    assert {
        expanded_map.shards[slot] for slot in expanded_map.moved_since(initial_map)
    } == {4}
    with pytest.raises(FileExistsError):
        store.save(expanded_map)

    write_shards(assign_shards(docs_df, expanded_map, KEYS), f"{tmp_path}/shards")
    written_rows = (
        spark.read.parquet(f"{tmp_path}/shards")
        .withColumn("size", record_size())
        .collect()
    )
    shard_bytes = [
        sum(sizes) for sizes in group_by_shard(written_rows, "size").values()
    ]
    assert (
        len(written_rows) == 3000
        and len(shard_bytes) == 5
        and max(shard_bytes) <= 1.02 * min(shard_bytes)
    )


def test_assigns_positions_to_all_edge_case_rows(spark, tmp_path):
    rows = [*EDGE_CASE_DOCS, *[(1, "again")] * 50]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "SHARD", "virtual_slot", "place", "first", "number"
    )
    slot_map = rebalance(
        docs_df, SlotMapStore(spark, str(tmp_path)), 3, KEYS, record_size(), slots=8
    )
    assigned_rows = records(
        assign_shard_positions(
            assign_shards(docs_df, slot_map, KEYS), slot_map, ["doc_id"], "place"
        )
    )
    assert_rows([(row["doc_id"], row["text"]) for row in assigned_rows], rows)
    assert_contiguous_positions(assigned_rows, "place")
    assert_conflicting_columns_preserved(assigned_rows[0])


def test_heavily_duplicated_row_does_not_skew_shards(spark, tmp_path):
    docs = [
        (doc_id, "x" * (doc_id % 9)) if doc_id % 3 else (None, None)
        for doc_id in range(3000)
    ]
    rows = records(
        queries.shard_assignments(spark, write_corpus(tmp_path, documents=docs))
    )
    assert np.ptp([sum(sizes) for sizes in group_by_shard(rows, "size").values()]) <= 10
    assert {
        (row["size"], row["text_crc32"]) for row in rows if row["doc_id"] is None
    } == {(1, 0)}
    assert_contiguous_positions(rows, "slot")


def test_shard_assignments_on_sample_corpus(spark, sample_dir):
    rows = records(queries.shard_assignments(spark, sample_dir))
    encoded_docs = [
        (doc_id, text.encode())
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_rows(
        [
            (
                row["doc_id"],
                row["size"],
                row["text_crc32"],
                row["law"],
                row["grown_shard"],
            )
            for row in rows
        ],
        [
            (doc_id, len(text) + 1, crc32(text), "bytes", None)
            for doc_id, text in encoded_docs
        ],
    )
    shard_bytes = {
        shard: sum(sizes) for shard, sizes in group_by_shard(rows, "size").items()
    }
    assert sorted(shard_bytes) == list(range(16)) and max(
        shard_bytes.values()
    ) <= 1.01 * min(shard_bytes.values())
    assert_contiguous_positions(rows, "slot")
