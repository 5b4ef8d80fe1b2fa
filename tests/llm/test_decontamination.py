"""Test the q-gram search against brute-force alignment of every passage with every text."""

import random

import numpy as np
import pytest
from pyspark import TaskContext

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    generate_text,
    read_rows,
    records,
)
from tests.support import assert_rows, frame
from tiermap.llm import decontamination, qgrams, queries
from tiermap.llm.decontamination import drop_contaminated, find_contamination
from tiermap.llm.qgrams import PassageIndex, MatchTolerance
from tiermap.llm.tables import CORPUS_SCHEMAS

ITEMS = [(item_id, generate_text(("item", item_id), 25)) for item_id in range(5)]
EDGE_CASE_ITEMS = [
    *ITEMS,
    ITEMS[0],
    (None, generate_text("nameless", 20)),
    (7, None),
    (8, ""),
    (9, "the of"),
]


def substring_edit_distance(passage, text):
    """Return the minimum edit distance between `passage` and any substring of `text`."""
    row = np.zeros(len(text) + 1, int)
    offsets = np.arange(len(text) + 1)
    for character in passage:
        row = np.append(
            row[0] + 1, np.minimum(row[:-1] + (text != character), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def apply_random_edits(codes, n_edits, rng):
    codes = list(codes)
    for _ in range(n_edits):
        position = rng.randrange(len(codes))
        codes[position : position + rng.randint(0, 1)] = rng.choice(
            [[], [rng.randint(1, 3)]]
        )
    return codes


@pytest.mark.parametrize("seed", range(30))
def test_search_has_no_false_negatives_or_false_positives(seed, monkeypatch):
    monkeypatch.setattr(qgrams, "_SEGMENT_CHARS", 128)
    monkeypatch.setattr(qgrams, "_SEGMENT_HITS", 300)
    rng = random.Random(seed)
    tolerance = MatchTolerance(
        passage_chars=30, min_chars=20, error_rate=0.1, gram_chars=4
    )
    items = [
        np.array(rng.choices([1, 2, 3], k=rng.randint(20, 50)), np.uint32)
        for _ in range(8)
    ]
    fragments = (
        apply_random_edits(item, rng.randint(0, 12), rng)
        + rng.choices([1, 2, 3], k=rng.randint(0, 9))
        for item in items
    )
    text = np.array(sum(fragments, []), np.uint32)

    expected = {}
    for item_index, item in enumerate(items):
        edits = min(
            substring_edit_distance(item[start : start + 30], text)
            for start in range(max(len(item) - 30, 0) + 1)
        )
        if edits <= min(len(item), 30) // 10:
            expected[item_index] = edits
    matches = [
        row
        for rows in PassageIndex(items, tolerance).search(text)
        for row in rows.tolist()
    ]
    assert {
        item: edits for item, _, _, edits in sorted(matches, key=lambda row: -row[3])
    } == expected


@pytest.mark.parametrize("typos", [0, 3, 4, 5, 6])
def test_finds_passage_within_edit_budget_at_any_offset(typos):
    item = np.arange(1, 201, dtype=np.uint32)
    index = PassageIndex([item], MatchTolerance())
    for start in range(len(item) - 63):
        # Deliberately corrupt the synthetic passage with a character that does not occur in the item.
        passage = item[start : start + 64].copy()
        passage[8 : 9 * typos : 9] = 999
        edits = [row[3] for rows in index.search(passage) for row in rows.tolist()]
        assert min(edits, default=None) == (typos if typos <= 5 else None)


def test_rejects_error_rate_above_qgram_lemma_bound():
    with pytest.raises(ValueError, match="no q-gram"):
        MatchTolerance(error_rate=0.2)


def make_contaminated_docs():
    # Passages are deliberately corrupted with case and punctuation changes, or with one typo every 20 characters.
    text_with_typos = "".join(
        "#" if i % 20 == 10 else char for i, char in enumerate(ITEMS[2][1])
    ).replace("#", "z")
    return {
        (1, f"\U0001f600 {ITEMS[0][1]}, {generate_text(1, 50)}"): [0],
        (2, f"{generate_text(2, 30_000)} {ITEMS[1][1].upper().replace(' ', ' -- ')}"): [
            1
        ],
        (3, text_with_typos): [2],
        (
            4,
            f"{ITEMS[3][1][40:125]} {generate_text(4, 9)} {ITEMS[4][1]} {generate_text('nameless', 20)}",
        ): [None, 3, 4],
        (5, f"{generate_text(5, 20)} {ITEMS[3][1][:40]}"): [],
        (6, f"{ITEMS[3][1][40:80]} {generate_text(6, 20)}"): [],
    }


@pytest.mark.parametrize("block_chars", [decontamination.BLOCK_CHARS, 400])
def test_finds_contamination_among_edge_case_rows(spark, block_chars):
    docs = [*make_contaminated_docs(), *EDGE_CASE_DOCS]
    benchmark_df = frame(spark, CORPUS_SCHEMAS["benchmark"], EDGE_CASE_ITEMS)
    rows = records(
        find_contamination(
            add_conflicting_columns(documents(spark, docs), "LEAKS"),
            benchmark_df,
            block_chars=block_chars,
        )
    )
    assert_rows(
        [
            (row["doc_id"], row["text"], [leak["item_id"] for leak in row["leaks"]])
            for row in rows
        ],
        [(*doc, make_contaminated_docs().get(doc, [])) for doc in docs],
    )
    exact_match_row = next(row for row in rows if row["doc_id"] == 1)
    assert exact_match_row["leaks"] == [
        {"item_id": 0, "start": 2, "end": 2 + len(ITEMS[0][1]), "edits": 0}
    ]
    assert_conflicting_columns_preserved(exact_match_row)


@pytest.mark.parametrize("step", ["fold", "PassageIndex"])
def test_benchmark_is_preprocessed_on_executors(spark, monkeypatch, step):
    original = getattr(decontamination, step)

    def require_task_context(*args):
        if TaskContext.get() is None:
            raise RuntimeError(f"{step} ran outside a task")
        return original(*args)

    monkeypatch.setattr(decontamination, step, require_task_context)
    docs_df = documents(spark, [*ITEMS, (9, "clean")])
    benchmark_df = frame(spark, CORPUS_SCHEMAS["benchmark"], ITEMS)
    assert_rows(
        drop_contaminated(docs_df, benchmark_df, block_chars=400), [(9, "clean")]
    )


def test_finds_suffix_of_very_long_item(spark):
    item = generate_text("book", 25_000)
    benchmark_df = frame(spark, CORPUS_SCHEMAS["benchmark"], [(1, item)])
    assert_rows(
        drop_contaminated(
            documents(spark, [(1, item[-80:]), (2, "clean")]), benchmark_df
        ),
        [(2, "clean")],
    )


def test_empty_benchmark_keeps_all_documents(spark):
    assert_rows(
        drop_contaminated(
            documents(spark, EDGE_CASE_DOCS),
            frame(spark, CORPUS_SCHEMAS["benchmark"], []),
        ),
        EDGE_CASE_DOCS,
    )


def test_flags_contamination_in_sample_corpus(spark, sample_dir):
    items = [text for (text,) in read_rows(sample_dir, "benchmark", "text")]
    docs = read_rows(sample_dir, "documents", "doc_id", "text")
    exact_match_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    shingles = {
        item[start : start + 30].lower()
        for item in items
        for start in range(0, len(item) - 30, 10)
    }
    partial_match_ids = {
        doc_id
        for doc_id, text in docs
        for lower in [text.lower()]
        if any(shingle in lower for shingle in shingles)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert set() < exact_match_ids <= flagged_ids <= partial_match_ids
