"""Test quality signals against a pure-Python reference, and predictions against labels not used in training."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    generate_text,
    read_rows,
    records,
)
from tests.support import assert_rows, get_executed_plan
from tiermap.llm import queries
from tiermap.llm.label_model import NO, YES, fit_label_model
from tiermap.llm.quality import drop_low_quality, score_quality, compute_text_signals

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_base_counts_match_reference_on_edge_case_rows(spark):
    rng = random.Random(2)
    eight_gram = "a b c d e f g h"
    texts = [
        "".join(
            rng.choices(["a ", "a ", "a ", "b\n", "\n ", "<é>\t"], k=rng.randrange(60))
        )
        for _ in range(150)
    ]
    texts += [
        generate_text(1, 19),
        generate_text(1, 20),
        eight_gram,
        "a " * 8,
        "a " * 9,
    ]
    texts += [
        f"{eight_gram} i {generate_text(2, n_filler_words)} {eight_gram} i"
        for n_filler_words in (41, 42)
    ]
    docs = [*enumerate(texts), *EDGE_CASE_DOCS]
    rows = records(
        score_quality(
            add_conflicting_columns(
                documents(spark, docs), "KEPT", "n_words", "votes", "signals"
            )
        )
    )
    assert_rows(
        [(row["doc_id"], *(row[name] for name in BASE_COLUMNS)) for row in rows],
        [(doc_id, *reference_base_counts(text or "")) for doc_id, text in docs],
    )
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    assert_conflicting_columns_preserved(rows[0])


def test_flags_words_with_unusual_character_at_any_position(spark):
    # Synthetic noisy words, including a Unicode replacement character to mimic corrupted text.
    noisy_words = [
        "@user",
        "#tag",
        "a$b",
        "a$b$c",
        "end#",
        "\U0001f600",
        "─┼─",
        "caf�s",
        "what?!",
    ]
    clean_words = [
        "word",
        "it's",
        "l’été",
        '("well-known"),',
        "été",
        "中文",
        "3.14",
        "why?",
    ]
    docs_df = documents(
        spark,
        [
            (doc_id, f"{word} " * 30)
            for doc_id, word in enumerate(noisy_words + clean_words)
        ],
    )
    rows = records(score_quality(docs_df))
    assert_rows(
        [
            (
                row["text"].split()[0],
                row["n_odd_words"],
                "odd_words" in row["objections"],
            )
            for row in rows
        ],
        [
            *((word, 30, True) for word in noisy_words),
            *((word, 0, False) for word in clean_words),
        ],
    )


@pytest.mark.parametrize("junk_docs", [0, 1, 30])
def test_drops_low_quality_docs_but_tolerates_single_rule_violation(spark, junk_docs):
    clean_docs = [(i, generate_text(i, 30 + 3 * i)) for i in range(100)]
    # Otherwise clean documents with one synthetic defect each: a mild insult or a few repeated headings.
    clean_docs += [
        (100, generate_text("rude", 200) + " stupid"),
        (101, "Note\n" * 4 + generate_text("notes", 200)),
    ]
    noise_fns = [" | ".join, "### ".join, lambda words: "!! ".join(words).upper()]
    noisy_docs = [
        (-1 - i, noise_fns[i % 3](generate_text(-i, 80).split()))
        for i in range(junk_docs)
    ]
    assert_rows(
        drop_low_quality(documents(spark, clean_docs + noisy_docs + [clean_docs[0]])),
        clean_docs + [clean_docs[0]],
    )


def test_em_recovers_simulated_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6, 0.9, 0.85])
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, YES, NO)
    votes = np.where(
        rng.random((40_000, 7)) < accuracies, true_labels, -true_labels
    ) * (rng.random((40_000, 7)) < 0.8)
    model = fit_label_model(
        Counter(map(tuple, votes.tolist())), 7, YES, lambda pattern: NO in pattern
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    correct = [
        (model.probability(row) > 0.5) == (label == YES)
        for row, (label,) in zip(votes[:4000], true_labels)
    ]
    assert np.mean(correct) > np.mean(
        np.sign(votes.sum(axis=1) + 0.5) == true_labels[:, 0]
    )


def test_signals_need_no_python_udfs_or_extra_shuffles(spark):
    plan = get_executed_plan(
        spark.range(3)
        .repartition(2)
        .select(compute_text_signals(F.col("id").cast("string")))
    )
    assert not re.search("Python|Arrow|Pandas", plan) and plan.count("Exchange") == 1


def test_predictions_match_sample_labels(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    labels = read_rows(sample_dir, "labels", "doc_id", "quality")
    for expected in (0, 1):
        predictions = [
            rows_by_id[doc_id].kept
            for doc_id, label in labels
            if label == expected and not rows_by_id[doc_id].base_failed
        ]
        assert predictions.count(bool(expected)) >= 0.97 * len(predictions) > 0
