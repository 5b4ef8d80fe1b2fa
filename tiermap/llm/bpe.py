"""Byte-pair encoding and decoding of a corpus with a compiled `MergeAutomaton`.

Tokenizers are loaded from `tokenizer.json` files. Normalization and pre-tokenization, which only split text into
words, are delegated to the `tokenizers` package so that they use the same Unicode tables. The automaton applies the
merges.

Token ids are stored as packed little-endian unsigned 32-bit integers, the layout that training data loaders
memory-map. Use `unpack_token_ids` to convert them to an array column.
"""

import json
import os
import re
import struct
from itertools import islice
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermap.llm.frames import text_or_empty, expand_struct
from tiermap.llm.merge_automaton import MergeAutomaton
from tiermap.llm.workers import apply_in_workers

_TOKEN_ID_DTYPE = np.dtype("<u4")
_ENCODED_FIELDS = [("n_tokens", pa.int64()), ("token_ids", pa.binary())]

# Encoding and decoding a slice of text needs about 30x its size in temporary arrays.
_SLICE_BYTES = 512 << 10

# Limits of the per-worker token id cache: the number of entries and the size in bytes of a cacheable piece.
_REMEMBERED_PIECES = 690_000
_MAX_CACHED_PIECE_BYTES = 48

# Used to validate that pre-tokenizing pieces separately gives the same words as pre-tokenizing their concatenation.
_PROBE_PIECES = ["It's", " 12345", "  o'clock", ",x", ".", "\n\nÉté!", "\t(x)", " \r\n"]


def resolve_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return str(Path(folder) / file_name)


def _build_byte_decoder() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to its byte. Unprintable bytes use code points from U+0100 up."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {
        chr(256 + unprintable.index(byte) if byte in unprintable else byte): byte
        for byte in range(256)
    }


def _cut_table() -> np.ndarray:
    """Build a lookup table of guaranteed word boundaries, indexed by byte pair as a big-endian integer.

    A boundary is guaranteed at the start of ASCII whitespace, and between an ASCII letter and a period or comma.
    """
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, list(b" \t\n\r")] = True
    is_boundary[
        [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
    ] = False
    is_boundary[np.ix_(list(ascii_letters.encode()), list(b".,"))] = True
    return is_boundary.ravel()


def _layout(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of an Arrow string or binary array."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(values.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets. Inverse of `_layout`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _validate_tokenizer_definition(definition: dict) -> None:
    model = definition["model"]
    decoder = definition["decoder"]
    options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if model["type"] != "BPE" or any(model.get(option) for option in options):
        raise ValueError(f"The model must be BPE without {', '.join(options)}")
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError("The decoder must be ByteLevel or absent")
    for token in definition["added_tokens"]:
        is_literal = not any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        if not is_literal or re.search(r"[\s.,]", token["content"]):
            raise ValueError(
                "Added tokens must be matched literally and hold no white space, full stop or comma"
            )


class Tokenizer:
    """A BPE tokenizer compiled from a file readable by the submitting machine. Its size is bounded by its vocabulary."""

    def __init__(self, path: str):
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_definition(definition)
        model = definition["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        hf_tokenizer = tokenizers.Tokenizer.from_str(
            json.dumps(definition | {"model": model | {"merges": []}})
        )
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        if self._words("".join(_PROBE_PIECES)) != [
            word for piece in _PROBE_PIECES for word in self._words(piece)
        ]:
            raise ValueError(
                "The pre-tokenizer must end a word at white space, a full stop or a comma"
            )

        # Assign each base token a unique character to distinguish a letter from its end-of-word variant.
        base_tokens = [token for token in vocabulary if token[1:] in ("", suffix)]
        self._suffix = suffix
        self._symbols = {
            token: chr(0x10000 + index) for index, token in enumerate(base_tokens)
        }
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._automaton = MergeAutomaton(
            {vocabulary[token]: symbol for token, symbol in self._symbols.items()},
            [
                (vocabulary[left], vocabulary[right], vocabulary[left + right])
                for left, right in merge_pairs
            ],
        )

        token_bytes = {
            token_id: token.encode()
            for token, token_id in (vocabulary | self._added).items()
        }
        if definition["decoder"]:
            byte_decoder = _build_byte_decoder()
            learned_tokens = vocabulary.keys() - self._added.keys()
            token_bytes |= {
                vocabulary[token]: bytes(byte_decoder[char] for char in token)
                for token in learned_tokens
            }
        self._labels = pa.array(
            [
                token_bytes.get(token_id, b"")
                for token_id in range(max(token_bytes) + 1)
            ],
            pa.large_binary(),
        )
        self._separator = pa.scalar(
            b"" if definition["decoder"] else b" ", pa.large_binary()
        )
        self._cut_table = _cut_table()
        self._remembered: dict[bytes, bytes] = {}

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._pre_tokenizer is None:
            return [text]
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def _encode_piece(self, piece: bytes) -> bytes:
        ids = []
        for part in self._around_added.split(piece.decode(errors="replace")):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for word in self._words(part):
                symbols = [
                    self._symbols.get(token, "")
                    for token in (*word[:-1], word[-1:] + self._suffix)
                ]
                ids += self._automaton.encode("".join(symbols))
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= _MAX_CACHED_PIECE_BYTES:
            if len(self._remembered) >= _REMEMBERED_PIECES:
                # Frequent pieces tend to be cached early, so evict the newest entries.
                for cache_key in list(
                    islice(reversed(self._remembered), _REMEMBERED_PIECES // 4)
                ):
                    del self._remembered[cache_key]
            self._remembered[piece] = packed_ids
        return packed_ids

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Return `n_tokens` and `token_ids` per text, splitting at word boundaries to encode each distinct piece once."""
        data, text_offsets = _layout(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cut_table.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)

        pieces = _to_binary_array(data, piece_offsets).dictionary_encode()
        cache_get = self._remembered.get
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            [
                cache_get(piece) or self._encode_piece(piece)
                for piece in distinct_pieces
            ],
            pa.large_binary(),
        )
        packed_ids, offsets = _layout(encoded.take(pieces.indices))
        offsets = offsets[piece_offsets.searchsorted(text_offsets)]
        columns = [
            pa.array(np.diff(offsets) // _TOKEN_ID_DTYPE.itemsize),
            _to_binary_array(packed_ids, offsets).cast(pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, type=pa.struct(_ENCODED_FIELDS))

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each id sequence by looking up its token bytes and joining them with the decoder's separator."""
        data, offsets = _layout(token_ids)
        token_bytes = pa.LargeListArray.from_arrays(
            offsets // _TOKEN_ID_DTYPE.itemsize,
            self._labels.take(data.view(_TOKEN_ID_DTYPE)),
        )
        joined = pc.binary_join(token_bytes, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return the fields from `encode` plus `decoded`, the text decoded from the token ids."""
        token_counts, token_ids = self.encode(texts).flatten()
        return pa.StructArray.from_arrays(
            [token_counts, token_ids, self.decode(token_ids)],
            [*dict(_ENCODED_FIELDS), "decoded"],
        )


def encode(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Tokenize each document and add `n_tokens` and `token_ids` columns, without a shuffle.

    No truncation, padding or surrounding special tokens are applied. Special tokens that appear literally in the text
    are encoded as such. Null or empty text produces no tokens.
    """
    column = apply_in_workers(
        docs.sparkSession,
        tokenizer.encode,
        text_or_empty(text),
        pa.struct(_ENCODED_FIELDS),
        _SLICE_BYTES,
    )
    return expand_struct(docs, column)


def decode(
    df: DataFrame, tokenizer: Tokenizer, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids, including special tokens, into a `decoded` column.

    Tokens are joined with spaces if the tokenizer has no decoder. Null ids decode to an empty string, and invalid
    UTF-8 is replaced with U+FFFD. An out-of-range token id fails the job.
    """
    ids = F.coalesce(token_ids, F.lit(b""))
    return df.withColumn(
        "decoded", apply_in_workers(df.sparkSession, tokenizer.decode, ids, pa.string())
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Run `encode` and `decode` in a single pass on the workers, to inspect how a tokenizer handles a corpus."""
    result_type = pa.struct([*_ENCODED_FIELDS, ("decoded", pa.string())])
    column = apply_in_workers(
        docs.sparkSession,
        tokenizer.round_trip,
        text_or_empty(text),
        result_type,
        _SLICE_BYTES,
    )
    return expand_struct(docs, column)


def unpack_token_ids(token_ids: str) -> Column:
    """Convert a column of packed token ids to `array<bigint>`."""
    hex_ids = F.regexp_extract_all(F.hex(token_ids), F.lit(".{8}"), 0)
    return F.transform(
        hex_ids,
        lambda hex_id: F.conv(
            F.regexp_replace(hex_id, "(..)(..)(..)(..)", "$4$3$2$1"), 16, 10
        ).cast("bigint"),
    )
