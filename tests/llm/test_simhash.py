"""Tests for SimHash grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    generate_text,
    read_rows,
    records,
)
from tests.support import assert_rows, frame, collect_rows
from tiermap.llm import queries
from tiermap.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    simhash,
)

ALL_BITS = 2**64 - 1


def signed(value):
    return value - (value >> 63 << 64)


def reference_simhash(text, shingle_size=3):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [
            words[i : i + shingle_size]
            for i in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


def expected_groups(docs):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    fingerprints = [fp for _, fp in doc_fingerprints]
    components = reference_components(fingerprints, find_close_pairs(fingerprints, 3))
    member_ids = {
        fp: [
            doc_id
            for doc_id, other_fp in doc_fingerprints
            if other_fp in components[fp] and doc_id is not None
        ]
        for fp in components
    }
    return [
        (doc_id, fp, min(member_ids[fp], default=None))
        for doc_id, fp in doc_fingerprints
    ]


@pytest.mark.parametrize(
    "text",
    ["", " ", "One", "two\x0bWORDS", "a b c", "a b c d", "É é\xa0x y z", "a a a a a b"],
)
def test_short_text_fingerprints_match_reference(text):
    assert simhash(text.encode(), 3) == signed(reference_simhash(text))


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_hamming_ball_components_match_brute_force(spark, distance):
    rng = random.Random(distance)
    fingerprints = [0, ALL_BITS, 1 << 63]
    for _ in range(600):
        base_fp = (
            rng.choice(fingerprints) if rng.random() < 0.9 else rng.getrandbits(64)
        )
        fingerprints.append(
            base_fp ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    fingerprints = list(map(signed, fingerprints))
    edges = collect_rows(
        link_fingerprints(
            frame(spark, {"fingerprint": "bigint"}, zip(fingerprints)), distance
        )
    )
    assert set(edges) <= set(find_close_pairs(fingerprints, distance))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    cluster = range(512)
    edges = collect_rows(
        link_fingerprints(frame(spark, {"fingerprint": "bigint"}, zip(cluster)), 3)
    )
    assert len(reference_components(cluster, edges)[0]) == len(cluster)
    assert len(edges) < len(find_close_pairs(cluster, 3)) / 2


def make_near_duplicates():
    original = generate_text("original", 3000)
    return [
        *((doc_id, f"{original} {doc_id}") for doc_id in range(1, 9)),
        (9, original.upper()),
        (None, original),
    ]


def test_edge_case_groups_match_reference(spark):
    docs = EDGE_CASE_DOCS + make_near_duplicates()
    expected = [
        (doc_id, signed(fp), component)
        for doc_id, fp, component in expected_groups(docs)
    ]
    assert [
        component for doc_id, _, component in expected if doc_id and doc_id > 0
    ] == [1] * 9
    assert_rows(
        near_duplicate_groups(
            add_conflicting_columns(documents(spark, docs), "fingerprint", "root")
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = records(
        drop_near_duplicates(
            add_conflicting_columns(
                documents(spark, EDGE_CASE_DOCS + make_near_duplicates()), "fate"
            )
        )
    )
    empty_text_duplicates = [(-1, None), (-2, ""), (None, None)]
    expected = {*EDGE_CASE_DOCS, make_near_duplicates()[0]}.difference(
        empty_text_duplicates
    )
    assert_rows([(row["doc_id"], row["text"]) for row in rows], expected)
    assert_conflicting_columns_preserved(rows[0])


def test_sample_corpus_groups_match_reference(spark, small_dir):
    expected = expected_groups(read_rows(small_dir, "documents", "doc_id", "text"))
    assert_rows(
        queries.simhash_groups(spark, small_dir),
        [(doc_id, f"{fp:016x}", component) for doc_id, fp, component in expected],
    )
