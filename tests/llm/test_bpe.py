"""Test the merge automaton against naive BPE merging, and full tokenizers against the `tokenizers` package."""

import json
import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    read_rows,
    records,
    sha256,
)
from tests.support import assert_rows
from tiermap.llm import bpe, queries
from tiermap.llm.merge_automaton import MergeAutomaton

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u3000.,!'",
    "'s",
    "'LL",
    "</w>",
    "<|endoftext|>",
    "<|",
    "e\u0301",
    "Σ",
    "İ",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    path = bpe.resolve_tokenizer_path(request.param)
    return bpe.Tokenizer(path), tokenizers.Tokenizer.from_file(path)


def reference_encoding(reference, text):
    ids = reference.encode(text or "", add_special_tokens=False).ids
    decoded = reference.decode(ids, skip_special_tokens=False)
    return {
        "n_tokens": len(ids),
        "token_ids": struct.pack(f"<{len(ids)}I", *ids),
        "decoded": decoded,
    }


def reference_bpe_merge(tokens, merges):
    for left, right, merged in merges:
        position = 0
        while position < len(tokens) - 1:
            if tokens[position : position + 2] == [left, right]:
                tokens[position : position + 2] = [merged]
            position += 1
    return tokens


@pytest.mark.parametrize("seed", range(40))
def test_automaton_matches_sequential_merges_on_all_short_words(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < 12:
        left = rng.randrange(len(vocab))
        right = rng.randrange(len(vocab))
        if (merged := vocab[left] + vocab[right]) not in vocab and len(merged) < 7:
            merges.append((left, right, len(vocab)))
            vocab.append(merged)
    automaton = MergeAutomaton({0: "a", 1: "b"}, merges)
    for word in (word for length in range(9) for word in product("ab", repeat=length)):
        assert automaton.encode("".join(word)) == reference_bpe_merge(
            ["ab".index(letter) for letter in word], merges
        )


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="after both of its parts"):
        MergeAutomaton({0: "a"}, [(1, 0, 2), (0, 0, 1)])


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_round_trip_matches_reference_on_arbitrary_text(pair, texts):
    tokenizer, reference = pair
    assert tokenizer.round_trip(pa.array(texts)).to_pylist() == [
        reference_encoding(reference, text) for text in texts
    ]


def test_cache_eviction_does_not_change_output(pair, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_PIECES", 40)
    (tokenizer, reference), text = pair, " ".join(f"w{i}" for i in range(500))
    for _ in range(2):
        assert tokenizer.round_trip(pa.array([text])).to_pylist() == [
            reference_encoding(reference, text)
        ]


def test_encodes_and_decodes_edge_case_rows(spark, pair):
    tokenizer, reference = pair
    encoded_df = bpe.encode(
        add_conflicting_columns(
            documents(spark, EDGE_CASE_DOCS), "N_TOKENS", "decoded"
        ),
        tokenizer,
    )
    rows = records(
        bpe.decode(encoded_df, tokenizer).withColumn(
            "ids", bpe.unpack_token_ids("token_ids")
        )
    )
    assert_rows([(row["doc_id"], row["text"]) for row in rows], EDGE_CASE_DOCS)
    for row in rows:
        assert reference_encoding(reference, row["text"]).items() <= row.items()
        assert (
            row["ids"]
            == reference.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert_conflicting_columns_preserved(row)


def test_null_ids_decode_to_empty_string(spark, pair):
    assert (
        bpe.decode(spark.sql("SELECT binary(NULL) AS token_ids"), pair[0])
        .first()
        .decoded
        == ""
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(
        Path(bpe.resolve_tokenizer_path(queries.TOKENIZER_FILE)).read_text(
            encoding="utf-8"
        )
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.Tokenizer(str(tmp_path / "dropout.json"))


def test_sample_corpus_digests_match_reference(spark, small_dir):
    reference = tokenizers.Tokenizer.from_file(
        bpe.resolve_tokenizer_path(queries.TOKENIZER_FILE)
    )
    expected = {
        doc_id: reference_encoding(reference, text)
        for doc_id, text in read_rows(small_dir, "documents", "doc_id", "text")
    }
    assert_rows(
        queries.compute_token_digests(spark, small_dir),
        [
            (doc_id, row["n_tokens"], sha256(row["token_ids"]), sha256(row["decoded"]))
            for doc_id, row in expected.items()
        ],
    )
