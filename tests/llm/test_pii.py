"""Test base PII spans against reference regexes, and spans added by weak supervision. All PII and keys are fake."""

import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    generate_text,
    read_rows,
    records,
    sha256,
)
from tests.support import assert_rows
from tiermap.llm import queries
from tiermap.llm.pii import find_pii, fit_pii_model, redact_pii
from tiermap.llm.pii_candidates import candidates


def extract_digits(span):
    return [int(digit) for digit in re.findall("[0-9]", span)]


def passes_luhn(span):
    weighted = [
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(span)))
    ]
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


BASE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span: max(map(int, span.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda span: 13 <= len(extract_digits(span)) <= 19 and passes_luhn(span),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span: 9 <= len(extract_digits(span)) <= 15,
    ),
}


def reference_base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    *"@.+- (a0é٣\n",
    "a@b.c",
    "@b.c",
    "1.2",
    "255.",
    "256",
    "0001",
    "4111 1111 1111 1111",
    "+1 612 555",
    "0" * 7,
]


@settings(max_examples=2000, deadline=None, database=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [
        candidate[:3] for candidate in candidates(text) if candidate.is_base
    ] == reference_base_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "+1 ", "a@", "A", "Ab", ":", "a-", "='"]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    list(candidates(unit * 200_000 + " a@b.c (at) 1 + = : -"))
    assert time.process_time() - start_time < 10


def generate_labelled_sentences(seed):
    """Generate `(sentence, pii)` pairs, where `pii` is None if the sentence contains no PII."""
    rng = random.Random(seed)
    name = f"{rng.choice(['Alice', 'Pierre', 'Carmen'])} {rng.choice(['Smith', 'Dupont', 'Quarnby'])}"
    place = f"{rng.choice(['Green', 'Upper', 'Grand'])} {generate_text(seed, 1).title()}ville"
    api_key = f"{rng.getrandbits(160):040x}"
    phone = f"612-555-{rng.randrange(100, 200):04d}"
    prefix = generate_text(seed, 5)
    order_number = 10 * rng.randrange(10**14, 10**15)
    return [
        (f"{prefix}. Dear Mr. {name}, thanks", name),
        (f"{prefix} in {place} today", None),
        (f'{prefix} token = "{api_key}"', api_key),
        (f"{prefix} item_{rng.randrange(999)}_of_the_long_catalogue", None),
        (f"{prefix} call {phone} now", phone),
        (f"{prefix} order {order_number + passes_luhn(str(order_number))}", None),
        (
            f"{prefix} mail jo{seed} [at] example [dot] org",
            f"jo{seed} [at] example [dot] org",
        ),
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (seed, text)
        for seed in range(150)
        for text, _ in generate_labelled_sentences(seed)
    ]
    return fit_pii_model(
        add_conflicting_columns(documents(spark, docs + EDGE_CASE_DOCS), "votes", "all")
    )


def test_weak_supervision_accuracy_on_held_out_sentences(model):
    cases = [
        case for seed in range(1000, 1050) for case in generate_labelled_sentences(seed)
    ]
    correct = [
        [text[span[1] : span[2]] for span in model.spans(text, 0.5)]
        == [pii] * bool(pii)
        for text, pii in cases
    ]
    assert sum(correct) >= 0.98 * len(cases)
    assert all(accuracy > 0.5 for accuracy in model.label_models["name"].accuracies)


def test_breaks_tied_votes_by_labeler_accuracy(spark):
    # The names and card numbers are synthetic.
    rng, texts = random.Random(0), []
    for seed in range(200):
        card_numbers = [
            f"{prefix}{check_digit}"
            for prefix in [rng.randrange(4 * 10**14, 5 * 10**14)]
            for check_digit in range(10)
        ]
        phrases = [
            "Mr. John Smith",
            "in Green Valley",
            next(filter(passes_luhn, card_numbers)),
        ]
        phrases += [
            str(rng.randrange(10**15, 10**16)),
            *["order for John Smith"] * (seed % 10 == 0),
        ]
        texts += [f"{phrase} {generate_text(seed, 3)}" for phrase in phrases]
    model = fit_pii_model(documents(spark, list(enumerate(texts))))

    for text, expected in {
        "order for John Smith": ["John Smith"],
        "or 4111111111111112": [],
    }.items():
        assert [sorted(candidate.votes) for candidate in candidates(text)] == [
            [-1, 0, 1]
        ]
        assert [text[span[1] : span[2]] for span in model.spans(text, 0.5)] == expected


def test_redacts_edge_case_rows(spark, model):
    overlapping_pii_doc = (
        1,
        "\U0001f600 a@1.2.3.4, +4111 1111 1111 9 or 4111-1111-1111-1112",
    )
    rows = records(
        redact_pii(
            add_conflicting_columns(
                documents(spark, [overlapping_pii_doc, *EDGE_CASE_DOCS]),
                "PII",
                "redacted",
            ),
            model,
        )
    )
    expected = [
        (1, "\U0001f600 [EMAIL], [PHONE] or 4111-1111-1111-1112"),
        *((doc_id, text or "") for doc_id, text in EDGE_CASE_DOCS),
    ]
    assert_rows([(row["doc_id"], row["redacted"]) for row in rows], expected)
    for row in rows:
        assert [
            (span["kind"], span["start"], span["end"]) for span in row["pii"]
        ] == reference_base_spans(row["text"] or "")
        assert_conflicting_columns_preserved(row)


def test_model_trained_on_empty_corpus_finds_only_base_spans(spark):
    pii_df = find_pii(
        documents(spark, [(1, "Mr. John Smith, a@b.example")]),
        fit_pii_model(documents(spark, [])),
    )
    assert [span.kind for span in pii_df.first().pii] == ["email"]


def test_detects_pii_in_sample_corpus(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        spans = reference_base_spans(text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS]
        assert rows_by_id[doc_id][:6] == (
            doc_id,
            *counts,
            sha256(",".join(serialized_spans)),
        )
        assert set(serialized_spans) <= set(rows_by_id[doc_id].spans.split(","))
        assert re.search("[0-9@]", text) or not rows_by_id[doc_id].spans
