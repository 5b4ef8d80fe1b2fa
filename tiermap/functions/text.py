"""Text normalization, tokenization and similarity functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lookbehind avoids quadratic matching: each run of inner whitespace is scanned once, not once per character.
_OUTER_WHITESPACE = r"(?U)\A\s++|(?<!\s)\s++\z"
_WORD = r"[\p{L}\p{N}]+"
_TRIGRAM = r"(?s)(?=(...))."


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def default_if_empty(text: Column, default: Column | str) -> Column:
    """Replace null and empty strings with the default. Whitespace-only strings are preserved."""
    return F.when(text != "", text).otherwise(default)


def join_words(*parts: Column) -> Column:
    """Concatenate the non-null parts with single spaces."""
    return F.concat_ws(" ", *parts)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including the tabs and non-breaking spaces `trim` leaves."""
    return F.regexp_replace(text, _OUTER_WHITESPACE, "")


def normalize_category(category: Column) -> Column:
    """Trim and lowercase a category, replacing null with the empty string."""
    return F.coalesce(F.lower(F.trim(category)), F.lit(""))


def words(text: Column) -> Column:
    """Tokenize text into lowercase, NFC-normalized sequences of letters and numbers.

    Spark has no Unicode normalization function, so this calls its bundled ICU library. Spark
    accepts such a call only in a projection: select the result before grouping or joining on it.
    """
    nfc_text = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    has_non_ascii = F.octet_length(text) > F.length(text)
    return F.regexp_extract_all(
        F.lower(F.when(has_non_ascii, nfc_text).otherwise(text)), F.lit(_WORD), 0
    )


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams (three code points each), without padding."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_TRIGRAM), 1))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two duplicate-free arrays; return 0 if either is null or empty."""
    overlap = F.array_size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(overlap, F.array_size(left) + F.array_size(right) - overlap),
        F.lit(0.0),
    )
