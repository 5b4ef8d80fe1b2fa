"""Detect and remove documents that contain exact or approximate matches of benchmark passages.

Spark tasks normalize the benchmark and index it in blocks of bounded size. Each index is broadcast and matched against
the full text of every document using q-gram filtering and banded alignment (see `qgrams`).

With a single block, the corpus is scanned once with no shuffle. Each additional block costs another scan, so set
`block_chars` as high as worker memory allows.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from tiermap.llm.characters import fold, build_normalization_table
from tiermap.llm.frames import text_or_empty, unique_column_name, left_join_lookup
from tiermap.llm.qgrams import PassageIndex, MatchTolerance
from tiermap.llm.workers import PickledCallable, apply_in_workers
from tiermap.sources.scratch import materialize_scratch_table

# Benchmark characters per broadcast, to within one chunk. The index for a block of this size takes about 60 MB.
BLOCK_CHARS = 2_000_000

# Items with more passages than this are split into chunks that are indexed and reported separately.
_PASSAGES_PER_CHUNK = 65_536

# Chunks are hashed into this many buckets so that cumulative character counts can be computed in parallel.
_BUCKETS = 256

Block = list[tuple[object, np.ndarray]]


def _normalize_and_chunk(
    items: DataFrame, table: np.ndarray, tolerance: MatchTolerance
) -> DataFrame:
    """Split normalized items into (`item_id`, `part`) chunks that overlap so every passage fits within a chunk."""
    overlap = tolerance.passage_chars

    def chunk_text(text: str) -> list[str]:
        normalized = fold(text, table)[0].tobytes().decode("utf-32-le")
        starts = (
            range(0, max(len(normalized) - overlap, 1), _PASSAGES_PER_CHUNK)
            if len(normalized) >= tolerance.min_chars
            else ()
        )
        return [
            normalized[start : start + _PASSAGES_PER_CHUNK + overlap]
            for start in starts
        ]

    def chunk_batch(texts: pa.Array) -> list[list[str]]:
        return [chunk_text(text) for text in texts.to_pylist()]

    parts = apply_in_workers(
        items.sparkSession, chunk_batch, F.col("text"), pa.list_(pa.string())
    ).alias("parts")
    return (
        items.distinct()
        .select("item_id", parts)
        .select("item_id", F.explode("parts").alias("part"))
    )


def _assign_blocks(parts: DataFrame, block_chars: int) -> DataFrame:
    """Assign each chunk to a `block`. A block may exceed `block_chars`, but by less than the size of its last chunk."""
    bucketed = materialize_scratch_table(
        parts.withColumn("bucket", F.pmod(F.xxhash64("item_id", "part"), _BUCKETS)),
        "parts",
    )
    size = F.length("part")
    bucket_sizes = dict(bucketed.groupBy("bucket").agg(F.sum(size)).collect())
    bucket_offsets = F.lit(
        [0, *accumulate(bucket_sizes.get(bucket, 0) for bucket in range(_BUCKETS))]
    )
    cumulative_window = (
        Window.partitionBy("bucket")
        .orderBy("item_id", "part")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (
        bucket_offsets[F.col("bucket").cast("int")]
        + F.sum(size).over(cumulative_window)
        - size
    )
    return bucketed.select(
        "item_id", "part", F.floor(start / block_chars).alias("block")
    )


class _ContaminationMatcher:
    """Matches texts against one block of the benchmark."""

    def __init__(self, block: Block, table: np.ndarray, tolerance: MatchTolerance):
        self._item_ids, parts = zip(*block)
        self._index = PassageIndex(parts, tolerance)
        self._table = table

    def __call__(self, texts: pa.Array) -> list[list[tuple]]:
        normalized, offsets = zip(
            *(fold(text, self._table) for text in texts.to_pylist())
        )
        padding = np.zeros(self._index.gap, np.uint32)
        row_starts = np.cumsum(
            [0, *(len(codes) + len(padding) for codes in normalized)]
        )

        spans = {}
        for matches in self._index.search(
            np.concatenate([part for codes in normalized for part in (codes, padding)])
        ):
            rows = (
                row_starts.searchsorted((matches[:, 1] + matches[:, 2]) // 2, "right")
                - 1
            )
            for row, (item, start, end, edits) in zip(rows.tolist(), matches.tolist()):
                first, last, min_edits = spans.get((row, item), (start, end, edits))
                spans[row, item] = (
                    min(first, start),
                    max(last, end),
                    min(min_edits, edits),
                )

        leaks = [[] for _ in normalized]
        for (row, item), (start, end, edits) in spans.items():
            first, last = offsets[row].take(
                [start - row_starts[row], end - 1 - row_starts[row]], mode="clip"
            )
            leaks[row].append((self._item_ids[item], first, last + 1, edits))
        return leaks


def _build_matchers(
    items: DataFrame, table: np.ndarray, tolerance: MatchTolerance, block_chars: int
) -> Iterator[PickledCallable]:
    """Yield a pickled `_ContaminationMatcher` per block. All are built on the executors, then collected one at a time."""

    def build_matcher(parts: pa.Table) -> pa.Table:
        codes = (
            np.frombuffer(part.encode("utf-32-le"), np.uint32)
            for part in parts["part"].to_pylist()
        )
        matcher = _ContaminationMatcher(
            list(zip(parts["item_id"].to_pylist(), codes)), table, tolerance
        )
        return pa.table(
            {"finder": [cloudpickle.dumps(matcher)], "block": parts["block"][:1]}
        )

    blocks = _assign_blocks(
        _normalize_and_chunk(items, table, tolerance), block_chars
    ).groupBy("block")
    matchers = materialize_scratch_table(
        blocks.applyInArrow(build_matcher, "finder binary, block bigint"),
        "finders",
        partition_by="block",
    )
    for (block,) in sorted(matchers.select("block").collect()):
        [(pickled_matcher,)] = (
            matchers.where(F.col("block") == block).select("finder").collect()
        )
        yield PickledCallable(pickled_matcher)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
    text: str = "text",
) -> DataFrame:
    """Add a `leaks` column listing the benchmark items that have a matching passage in each document.

    `benchmark` must have `item_id` and `text` columns. Before matching, text is lowercased and each run of
    non-alphanumeric characters is replaced with a single space.

    Each entry has the `item_id`, the `start` and `end` code point offsets of the span covering the item's matched
    passages, and `edits`, the edit distance of the closest match. The array is sorted, and is empty for
    uncontaminated, null or empty text. Benchmark items are deduplicated, and null or very short items never match.
    An empty benchmark produces no matches.
    """
    spark = docs.sparkSession
    table = build_normalization_table(keep_digits=True)
    texts = text_or_empty(text)
    id_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    leak_type = pa.struct(
        [
            ("item_id", id_type),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("edits", pa.int32()),
        ]
    )
    empty_leaks = F.array().cast(from_arrow_type(pa.list_(leak_type)))

    def apply_matcher(matcher: PickledCallable) -> Column:
        return apply_in_workers(spark, matcher, texts, pa.list_(leak_type))

    def materialize_matches(matcher: PickledCallable) -> DataFrame:
        matches = docs.select(
            F.md5(texts).alias("key"), apply_matcher(matcher).alias("leaks")
        )
        return materialize_scratch_table(
            matches.select("key", F.explode("leaks").alias("leak")).distinct(), "leaks"
        )

    matchers = _build_matchers(
        benchmark.select("item_id", text_or_empty("text").alias("text")),
        table,
        tolerance,
        block_chars,
    )
    first_matcher = next(matchers, None)
    if first_matcher is None:
        return docs.withColumn("leaks", empty_leaks)
    remaining_matches = [materialize_matches(matcher) for matcher in matchers]
    if not remaining_matches:
        return docs.withColumn("leaks", F.sort_array(apply_matcher(first_matcher)))

    lookup_col = unique_column_name(docs, "_more")
    by_text = reduce(lambda acc, df: acc.union(df), remaining_matches).groupBy("key")
    joined = left_join_lookup(
        docs,
        F.md5(texts),
        by_text.agg(F.collect_set("leak").alias("leaks")),
        lookup_col,
    )
    leaks = F.array_union(
        apply_matcher(first_matcher),
        F.coalesce(F.col(lookup_col)["leaks"], empty_leaks),
    )
    return joined.withColumn("leaks", F.sort_array(leaks)).drop(lookup_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
    text: str = "text",
) -> DataFrame:
    """Return the rows for which `find_contamination` reports no matches, with all columns unchanged."""
    packed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (
        find_contamination(packed, benchmark, tolerance, block_chars)
        .where("size(leaks) = 0")
        .select("row.*")
    )
