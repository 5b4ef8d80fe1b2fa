"""Test language identification on held-out text. The toy languages are generated from syllable lists."""

import random
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpus import (
    DOC_SCHEMA,
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    read_rows,
    records,
)
from tests.support import assert_rows, frame
from tiermap.llm import queries
from tiermap.llm.language import fit_language_model, identify_language
from tiermap.llm.svm import fit_linear_svm

LABELLED_DOC_SCHEMA = DOC_SCHEMA | {"lang": "string"}
SYLLABLES = {
    "es": "la de que os ción mente ue",
    "pt": "la de que os ção mente ão",
    "it": "la di che os zione mente gli",
    "ru": "на ост ли щы",
    "klingon": "tlh gha qap vetl",
}


def generate_language_text(language, seed, n_words=40):
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(n_words)
    )


def training_rows():
    rows = [
        (None, generate_language_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    return (
        rows
        + [rows[0]] * 300
        + [(1, None, "xx"), (2, "123", "xx"), (3, "unlabelled", None)]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        add_conflicting_columns(
            frame(spark, LABELLED_DOC_SCHEMA, training_rows()), "draw", "label"
        ),
        texts_per_side=30,
    )


def test_trains_pairwise_svms_between_and_within_families(model):
    assert model.members == {
        "Romance": ["es", "it", "pt"],
        "Slavic": ["ru"],
        "klingon": ["klingon"],
    }
    assert (
        sorted(family or "" for family, _, _ in model.machines)
        == [""] * 3 + ["Romance"] * 3
    )


def test_distinguishes_similar_languages(model):
    for language in SYLLABLES:
        assert [
            model.predict(generate_language_text(language, seed))[0]
            for seed in range(100, 130)
        ] == [language] * 30


def test_prediction_does_not_truncate_long_text(model):
    assert model.predict("12 " * 100_000 + generate_language_text("ru", "late"))[
        :2
    ] == ("ru", "Slavic")


def test_training_is_independent_of_row_order(spark, model):
    retrained = fit_language_model(
        frame(spark, LABELLED_DOC_SCHEMA, training_rows()[::-1]).repartition(5),
        texts_per_side=30,
    )
    assert all(
        np.array_equal(weights, retrained.machines[svm_key])
        for svm_key, weights in model.machines.items()
    )


def test_handles_edge_case_rows(spark, model):
    docs = [*EDGE_CASE_DOCS, (1, "12 + 3 = ½ \U0001f600")]
    rows = records(
        identify_language(
            add_conflicting_columns(documents(spark, docs), "Score", "lang_pred"), model
        )
    )
    assert_rows([(row["doc_id"], row["text"]) for row in rows], docs)
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            row["lang_pred"] in (SYLLABLES if has_letter else ["und"])
            and 0 <= row["score"] <= has_letter
        )
        assert_conflicting_columns_preserved(row)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", None, 0)), ([(1, "word", "en")], ("en", "Germanic", 1))],
)
def test_handles_fewer_than_two_training_languages(spark, rows, expected):
    assert (
        fit_language_model(frame(spark, LABELLED_DOC_SCHEMA, rows)).predict("anything")
        == expected
    )


def test_svm_maximizes_margin():
    points = [(1, 2), (3, 3), (1, -2), (5, -9)]
    examples = [(np.arange(2), np.float32(point)) for point in points]
    weights = fit_linear_svm(
        examples, [True, True, False, False], 2, cost=100, epochs=200, tolerance=1e-7
    )
    assert weights == pytest.approx([0, 0.5], abs=1e-4)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    true_labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: crc32(str(doc_id).encode()) % 4 == 2 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
