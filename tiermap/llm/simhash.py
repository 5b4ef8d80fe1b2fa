"""Near-duplicate document detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance r if and only if some variant lies within r / 2 of both, rounded down for
one (its inner ball) and up for the other (its outer ball). Each distinct fingerprint therefore emits its outer ball,
the variants are shuffled, and fingerprints whose balls intersect are linked.

A ball of radius 2 contains 2,081 variants, too many to shuffle as individual rows. Variants are instead bucketed into
cells by a hash that is linear under XOR, so the cell of `fingerprint ^ mask` is `cell(fingerprint) ^ cell(mask)`. One
row represents all of a fingerprint's variants in a cell, and the receiving task enumerates them.
"""

from collections import defaultdict
from functools import reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tiermap.llm.frames import document_key, text_or_empty, left_join_lookup
from tiermap.llm.workers import apply_in_workers
from tiermap.operators.components import connected_components
from tiermap.operators.joins import join_skewed
from tiermap.operators.ranking import first_per_key
from tiermap.session import shuffle_partitions
from tiermap.sources.scratch import materialize_scratch_table

_BITS = 64
_SEED = 42

# Maximum number of shingles per bit-counting block. Also keeps the counts within 16 bits.
_BLOCK_SHINGLES = 50_000

# The cell count is chosen so that each cell receives the equivalent of this many balls, with at least 2 ** 10 cells.
_BALLS_PER_CELL = 4096
_MIN_CELL_BITS = 10

_ROWS_PER_TASK = 5_000_000


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text. A bit is set if it is set in the majority of shingle hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while block := b"".join(islice(hashes, _BLOCK_SHINGLES)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _hash_to_cell(value: Column, cell_bits: int) -> Column:
    """Hash a value to a cell by XOR folding: bit i of the value flips bit i modulo `cell_bits` of the cell."""
    parts = (F.shiftrightunsigned(value, shift) for shift in range(0, _BITS, cell_bits))
    return reduce(lambda left, right: left.bitwiseXOR(right), parts).bitwiseAND(
        (1 << cell_bits) - 1
    )


def _flip_masks_by_cell(radius: int, cell_bits: int) -> dict[int, np.ndarray]:
    """Return all masks with at most `radius` bits set, grouped by cell."""
    cell_masks = defaultdict(list)
    for size in range(radius + 1):
        for bits in combinations(range(_BITS), size):
            cell_masks[reduce(xor, (1 << bit % cell_bits for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return {
        cell: np.array(masks, np.uint64).view(np.int64)
        for cell, masks in cell_masks.items()
    }


def _find_collisions(
    cell_rows: pa.Table, inner: dict[int, np.ndarray], outer: dict[int, np.ndarray]
) -> pa.Table:
    """Enumerate the variants in one cell and return pairs of fingerprints that share a variant.

    Fingerprints that share a variant are paired with a single representative whose inner ball contains it. This gives
    the same connected components as emitting all pairs, with an edge count that is linear in the group size.
    """
    cell_rows = cell_rows.sort_by(
        [("route", "ascending"), ("fingerprint", "ascending")]
    )
    routes, starts = np.unique(cell_rows["route"].to_numpy(), return_index=True)
    fingerprints_by_route = dict(
        zip(routes.tolist(), np.split(cell_rows["fingerprint"].to_numpy(), starts[1:]))
    )

    empty = np.empty(0, np.int64)
    inner_groups = [
        (fingerprints_by_route.get(route, empty), masks)
        for route, masks in inner.items()
    ]
    variants = np.concatenate(
        [(group[:, None] ^ masks).ravel() for group, masks in inner_groups]
    )
    variants, first_indices = np.unique(variants, return_index=True)
    representatives = np.concatenate(
        [group.repeat(len(masks)) for group, masks in inner_groups]
    )[first_indices]
    variant_index = pd.Index(variants)

    pairs = []
    for route, group in fingerprints_by_route.items():
        match_indices = variant_index.get_indexer(
            (group[:, None] ^ outer[route]).ravel()
        )
        hits = np.flatnonzero(match_indices >= 0)
        pairs.append(
            np.stack(
                [group[hits // len(outer[route])], representatives[match_indices[hits]]]
            )
        )
    left, right = np.concatenate(pairs, axis=1)
    edges = pa.table(
        {"low": np.minimum(left, right), "high": np.maximum(left, right)}
    ).filter(left != right)
    return edges.group_by(["low", "high"], use_threads=False).aggregate([])


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (`low`, `high`) edges that transitively connect all `fingerprint` values within `max_distance` bits."""
    if not 0 <= max_distance <= 6:
        raise ValueError("Ball hashing suits distances of 0 to 6 bits")
    count = fingerprints.count()
    cell_bits = max(_MIN_CELL_BITS, (count // _BALLS_PER_CELL).bit_length())
    inner = _flip_masks_by_cell(max_distance // 2, cell_bits)
    outer = _flip_masks_by_cell((max_distance + 1) // 2, cell_bits)

    # Repartition explicitly: AQE would size these tasks by their small input rather than their exploded output.
    n_partitions = max(
        shuffle_partitions(fingerprints.sparkSession),
        count * len(outer) // _ROWS_PER_TASK,
    )
    distinct = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(n_partitions, "fingerprint")
    )
    exploded = distinct.withColumn("route", F.explode(F.lit(list(outer))))
    cells = exploded.withColumn(
        "cell",
        _hash_to_cell(F.col("fingerprint"), cell_bits).bitwiseXOR(F.col("route")),
    )
    pairs = cells.groupBy("cell").applyInArrow(
        lambda cell: _find_collisions(cell, inner, outer), "low bigint, high bigint"
    )
    return pairs.distinct().where(F.expr("bit_count(low ^ high)") <= max_distance)


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `root`, the smallest fingerprint in its connected component."""

    def hash_texts(texts: pa.Array) -> list[int]:
        return [simhash(value, shingle_words) for value in texts.to_pylist()]

    fingerprint = apply_in_workers(
        docs.sparkSession,
        hash_texts,
        text_or_empty(text_col).cast("binary"),
        pa.int64(),
    )
    hashed = materialize_scratch_table(
        docs.select(
            document_key(id_col, text_col).alias("key"),
            fingerprint.alias("fingerprint"),
        ),
        "prints",
    )
    roots = connected_components(link_fingerprints(hashed, max_distance)).toDF(
        "fingerprint", "root"
    )
    return join_skewed(hashed, roots, ["fingerprint"], "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words` words
    forms a single shingle. Null or blank text has fingerprint 0 and is linked like any other. Rows are linked only by
    fingerprint, not by equal ids. `component_id` is null if every id in the component is null.
    """
    clustered = _cluster_fingerprints(
        docs, shingle_words, max_distance, id_col, text_col
    )
    min_ids = clustered.groupBy("root").agg(F.min("key.id").alias("component_id"))
    return join_skewed(clustered, min_ids, ["root"]).select(
        F.col("key.id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, with all columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken deterministically by row content.
    """
    members = (
        _cluster_fingerprints(docs, shingle_words, max_distance, id_col, text_col)
        .groupBy("root", "key")
        .count()
    )
    canonical_keys = members.groupBy("root").agg(
        F.expr("min(struct(key.id IS NULL, key)).key AS winner")
    )
    duplicates = join_skewed(members, canonical_keys, ["root"]).where(
        "key != winner OR count > 1"
    )
    duplicate_lookup = materialize_scratch_table(
        duplicates.selectExpr("key", "key = winner AS wins"), "duplicates"
    )

    packed = docs.select(
        document_key(id_col, text_col).alias("key"), F.struct("*").alias("row")
    )
    flagged = left_join_lookup(packed, F.col("key"), duplicate_lookup, "fate")
    deduped = flagged.where("fate IS NULL")
    if not duplicate_lookup.where("wins").isEmpty():
        deduped = deduped.union(
            first_per_key(
                flagged.where("fate.wins"), ["key"], [F.xxhash64(F.to_json("row"))]
            )
        )
    return deduped.select("row.*")
