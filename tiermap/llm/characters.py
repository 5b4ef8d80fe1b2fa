"""Text normalization and character n-gram hashing on arrays of code points."""

import sys

import numpy as np

SPACE = ord(" ")

# Multiplicative hashing constant: an odd number near 2**32 / golden ratio that mixes the input into the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def build_normalization_table(keep_digits: bool) -> np.ndarray:
    """Build a code point lookup table that lowercases letters, optionally keeps digits, and maps the rest to spaces."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = codes.view("U1")
    is_word_char = (
        np.strings.isalnum(characters)
        if keep_digits
        else np.strings.isalpha(characters)
    )
    table = np.where(is_word_char, codes, np.uint32(SPACE))
    uppercase_codes = np.flatnonzero(is_word_char & np.strings.istitle(characters))
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table


def fold(text: str, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normalize text to words separated by single spaces, returning the code points and their original offsets."""
    codes = table.take(np.frombuffer(text.encode("utf-32-le"), np.uint32))
    in_word = codes != SPACE
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    offsets = np.flatnonzero(keep_mask)
    if len(offsets) and not in_word[offsets[-1]]:
        offsets = offsets[:-1]
    return codes.take(offsets), offsets


def hash_ngrams(codes: np.ndarray, size: int) -> np.ndarray:
    """Return a 32-bit hash of each n-gram of `size` code points. Only the high bits are well mixed."""
    count = max(len(codes) - size + 1, 0)
    hashes = np.zeros(count, np.uint32)
    for offset in range(size):
        hashes += codes[offset : offset + count]
        hashes *= _HASH_MULTIPLIER
    return hashes
