"""Cross-document line deduplication in pure Spark SQL.

Only line hashes are sorted. They are range-partitioned with a secondary sort by document and position, so a single
streaming pass sees each line's first occurrence before its duplicates. The output is a set of run-length encoded keep
bitmaps, which can be stored instead of a second copy of the corpus and applied at read time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiermap.llm.frames import (
    document_key,
    lower_ascii,
    text_or_empty,
    unique_column_name,
    expand_struct,
    left_join_lookup,
)
from tiermap.operators.hot_keys import hot_key_condition
from tiermap.operators.joins import join_skewed
from tiermap.session import shuffle_partitions
from tiermap.sources.scratch import materialize_scratch_table

_WHITE_SPACE = " \t\n\x0b\x0c\r"

# A line is salted as a hot key if it would fill half a partition. That row count threshold is clamped to these bounds.
_HOT_LINE_ROWS = (200, 1_000_000)


def _split_lines(text: str) -> Column:
    return F.split(text_or_empty(text), "\n")


def _extract_line_occurrences(
    docs: DataFrame, min_chars: int, doc_id: str, text: str
) -> DataFrame:
    """The 128-bit hash and the place of every line that is long enough to be dropped."""
    split = docs.select(
        document_key(doc_id, text).alias("key"), _split_lines(text).alias("lines")
    )
    lines = split.select("key.*", F.size("lines").alias("n_lines"), "lines").select(
        "id",
        "text_hash",
        "n_lines",
        F.posexplode_outer("lines").alias("position", "line"),
    )
    stripped = F.btrim("line", F.lit(_WHITE_SPACE))
    eligible_lines = lines.filter(F.length(stripped) >= min_chars)
    return eligible_lines.withColumn("line", F.unhex(F.md5(lower_ascii(stripped))))


def _scan_occurrences(occurrences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort each key's occurrences by descending document id, then by position, and rank the documents.

    Adds `first_id` (the document id of the first occurrence), `nth` (the 1-based dense rank of the row's document) and
    `n_docs` (the distinct document count).
    """
    order = [F.desc_nulls_last("id"), "position"]
    doc_window = Window.partitionBy(*keys).orderBy(order[0])
    partitioned = occurrences.repartitionByRange(*keys).sortWithinPartitions(
        *keys, *order
    )
    ranked = partitioned.withColumns(
        {
            "first_id": F.first("id").over(doc_window),
            "nth": F.dense_rank().over(doc_window),
        }
    )
    return ranked.withColumn("n_docs", F.max("nth").over(Window.partitionBy(*keys)))


def _scan_hot_occurrences(occurrences: DataFrame, min_docs: int) -> DataFrame:
    """Like `_scan_occurrences`, but for lines too frequent for one partition. `n_docs` is exact up to `min_docs`.

    Each line is salted and scanned per salt bucket, then the top documents from all buckets are scanned again.
    """
    n_salts = shuffle_partitions(occurrences.sparkSession)
    salted = occurrences.withColumn(
        "slice", F.pmod(F.xxhash64("id", "text_hash", "position"), F.lit(n_salts))
    )
    top_per_salt = _scan_occurrences(salted.distinct(), ["line", "slice"]).filter(
        F.col("nth") <= min_docs
    )
    candidate_docs = top_per_salt.groupBy("line", "id").agg(
        F.min("position").alias("position")
    )
    first_occurrences = _scan_occurrences(
        materialize_scratch_table(candidate_docs, "line-heads"), ["line"]
    ).filter("nth = 1")
    return join_skewed(
        occurrences, first_occurrences.select("line", "first_id", "n_docs"), ["line"]
    )


def _find_duplicate_occurrences(occurrences: DataFrame, min_docs: int) -> DataFrame:
    """Return the occurrences of lines found in at least `min_docs` documents, excluding each line's first document."""
    min_threshold, max_threshold = _HOT_LINE_ROWS
    half_partition_rows = occurrences.count() // (
        2 * shuffle_partitions(occurrences.sparkSession)
    )
    is_hot = hot_key_condition(
        occurrences,
        ["line"],
        min(max(half_partition_rows, min_threshold), max_threshold),
    )

    def select_duplicates(scanned: DataFrame) -> DataFrame:
        return scanned.filter(f"n_docs >= {min_docs} AND NOT id <=> first_id").select(
            *occurrences.columns
        )

    if is_hot is None:
        return select_duplicates(_scan_occurrences(occurrences, ["line"]))
    regular_df = _scan_occurrences(occurrences.filter(~is_hot), ["line"])
    hot_df = _scan_hot_occurrences(occurrences.filter(is_hot), min_docs)
    return select_duplicates(regular_df).union(select_duplicates(hot_df))


def build_keep_bitmaps(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Build a bitmap of the lines to keep for each document that has lines to drop.

    Text is split on line feeds, and lines are compared after trimming whitespace and lowercasing ASCII letters. A line
    of at least `min_chars` code points that appears in at least `min_docs` documents is kept only in the document with
    the largest id, which retains all its occurrences. Rows with the same id count as one document. Rows with a null id
    also count as one document, and null is treated as the smallest id.

    The result has the columns `key` (see `document_key`) and `keep`, the run-length encoded bitmap, which holds the
    `start` and `length` of each run of kept lines. Documents absent from the result keep all their lines.
    """
    occurrences = materialize_scratch_table(
        _extract_line_occurrences(docs, min_chars, doc_id, text), "lines"
    )
    duplicates_by_doc = _find_duplicate_occurrences(occurrences, min_docs).groupBy(
        "id", "text_hash", "n_lines"
    )
    runs = F.zip_with(
        F.array_prepend("gaps", -1),
        F.array_append("gaps", F.col("n_lines")),
        lambda prev_gap, next_gap: F.struct(
            (prev_gap + 1).alias("start"), (next_gap - prev_gap - 1).alias("length")
        ),
    )
    return duplicates_by_doc.agg(
        F.sort_array(F.collect_set("position")).alias("gaps")
    ).select(
        F.struct("id", "text_hash").alias("key"),
        F.filter(runs, lambda run: run["length"] > 0).alias("keep"),
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add `kept_text` (the kept lines joined by line feeds), `n_lines` (the original line count) and `n_dropped`.

    Null or empty text counts as one empty line. Text with no dropped lines is returned unchanged, even if null. If all
    lines are dropped, the result is an empty string.
    """
    bitmap_col = unique_column_name(docs, "_bitmap")
    keep_runs = F.col(bitmap_col)["keep"]

    def filter_lines(lines: Column) -> Column:
        kept_lines = F.flatten(
            F.transform(
                keep_runs, lambda run: F.slice(lines, run["start"] + 1, run["length"])
            )
        )
        n_kept = F.aggregate(keep_runs, F.lit(0), lambda acc, run: acc + run["length"])
        return F.struct(
            F.coalesce(F.array_join(kept_lines, "\n"), text).alias("kept_text"),
            F.size(lines).cast("bigint").alias("n_lines"),
            F.coalesce(F.size(lines) - n_kept, F.lit(0))
            .cast("bigint")
            .alias("n_dropped"),
        )

    joined = left_join_lookup(docs, document_key(doc_id, text), bitmaps, bitmap_col)
    return expand_struct(
        joined, F.transform(F.array(_split_lines(text)), filter_lines)[0]
    ).drop(bitmap_col)


def deduplicate_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate lines using `build_keep_bitmaps` and `apply_bitmaps`. All rows are returned, even duplicate ones."""
    bitmaps = materialize_scratch_table(
        build_keep_bitmaps(docs, min_chars, min_docs, doc_id, text), "bitmaps"
    )
    return apply_bitmaps(docs, bitmaps, doc_id, text)
