"""Test line deduplication against a pure-Python reference implementation."""

import math
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    records,
)
from tests.support import assert_rows, get_executed_plan
from tiermap.llm.lines import deduplicate_lines, build_keep_bitmaps

BANNER = "Accept all cookies to continue"


def reference_line_dedup(docs):
    def normalize_line(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(
                -math.inf if doc_id is None else doc_id
            )
    max_doc_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if max_doc_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def outcome(rows):
    return [
        (row["doc_id"], row["kept_text"], row["n_lines"], row["n_dropped"])
        for row in rows
    ]


def test_matches_reference_at_thresholds_and_on_edge_case_rows(spark):
    lines = [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "\U0001f600" * 19,
        BANNER,
        f"\x0b {BANNER.upper()}\r",
        f"\xa0{BANNER}",
        "",
    ]
    lines += [f"a line that few documents have, number {i}" for i in range(40)]
    rng = random.Random(1)
    ids = [None, None, 5, *range(30)]
    docs = [
        (doc_id, "\n".join(rng.choices(lines, k=4) + rng.choices(lines[:8], k=2)))
        for doc_id in ids
    ]
    docs += [
        *EDGE_CASE_DOCS,
        docs[8],
        (40, f"{BANNER}\n{BANNER}"),
        (35, BANNER),
        (36, f"{BANNER}\nx\n" * 5000),
    ]
    rows = records(
        deduplicate_lines(
            add_conflicting_columns(
                documents(spark, docs), "N_Lines", "kept_text", "position"
            )
        )
    )
    assert_rows(outcome(rows), reference_line_dedup(docs))
    assert {(40, f"{BANNER}\n{BANNER}", 2, 0), (35, "", 1, 1), (-1, None, 1, 0)} <= set(
        outcome(rows)
    )
    assert_conflicting_columns_preserved(rows[0])


@pytest.mark.parametrize("ids", [range(2000), [1, 2] * 1000, [1, 2] * 1000 + [None]])
def test_matches_reference_with_skewed_line_key(spark, ids):
    docs = [
        (doc_id, f"{BANNER}\nthe own line of row number {row_index}")
        for row_index, doc_id in enumerate(ids)
    ]
    assert_rows(
        outcome(records(deduplicate_lines(documents(spark, docs)))),
        reference_line_dedup(docs),
    )


def test_bitmaps_use_run_length_encoding_and_range_partitioning(spark):
    docs = [
        (1, f"a\nb\n{BANNER}\n{BANNER}\nc"),
        (2, BANNER),
        (3, BANNER),
        (4, "untouched"),
    ]
    bitmaps_df = build_keep_bitmaps(documents(spark, docs))
    assert {row.key.id: list(map(tuple, row.keep)) for row in bitmaps_df.collect()} == {
        1: [(0, 2), (4, 1)],
        2: [],
    }
    plan = get_executed_plan(bitmaps_df)
    assert re.findall(r"Exchange (\w+)", plan) == [
        "hashpartitioning",
        "rangepartitioning",
    ]
    assert not re.search("Python|Arrow|Pandas", plan)
