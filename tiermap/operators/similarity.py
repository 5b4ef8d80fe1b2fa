"""Finding the pairs of similar texts among very many, by the Jaccard index of their trigrams."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.functions.text import trigrams
from tiermap.operators.partitioning import partition_by, required_task_count
from tiermap.session import shuffle_partitions
from tiermap.sources.scratch import checkpoint, materialize_scratch_table

_BITMAP_WORDS = 4
_BITMAP = [f"bits_{word}" for word in range(_BITMAP_WORDS)]

# A verifying task holds the texts of its pairs, and hands back its results in batches, since texts may be long.
_PAIRS_PER_TASK = 200_000
_PAIRS_PER_BATCH = 1_000


@dataclass(frozen=True)
class Banding:
    """MinHash bands: two texts become candidates if all `rows` hashes of any band agree."""

    rows: int
    bands: int

    @classmethod
    def fitting(cls, text_count: int, threshold: float, miss_rate: float) -> "Banding":
        """Bands that miss a pair at the threshold with the given chance, and a closer pair less often.

        They lengthen with the logarithm of the number of texts, which keeps chance collisions in step
        with the texts instead of with their square.
        """
        rows = max(5, round(math.log(max(text_count, 1)) / 2))
        collision = threshold**rows
        return cls(
            rows,
            (
                math.ceil(math.log(miss_rate) / math.log1p(-collision))
                if collision < 1
                else 1
            ),
        )


def _mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer, which spreads every input bit over all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _compute_band_keys(
    hashes: np.ndarray, starts: np.ndarray, banding: Banding
) -> dict[str, object]:
    """The key of each band, for the texts whose distinct trigram hashes begin at `starts`."""
    multipliers = _mix64(
        np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)
    ) | np.uint64(1)
    keys = np.zeros((banding.bands, len(starts)), np.uint64)
    for position, multiplier in enumerate(multipliers):
        band = position // banding.rows
        keys[band] = _mix64(
            keys[band] ^ np.minimum.reduceat(hashes * multiplier, starts)
        )
    return {"buckets": list(keys.T.copy().view(np.int64))}


def _compute_bitmaps(hashes: np.ndarray, starts: np.ndarray) -> dict[str, object]:
    """The size and the parity bitmap, for the texts whose distinct trigram hashes begin at `starts`."""
    word, bit = np.divmod(hashes % np.uint64(64 * _BITMAP_WORDS), np.uint64(64))
    bitmap = {
        name: np.bitwise_xor.reduceat(
            (word == index).astype(np.uint64) << bit, starts
        ).view(np.int64)
        for index, name in enumerate(_BITMAP)
    }
    return {"size": np.diff(starts, append=len(hashes)), **bitmap}


def _compute_sketches(
    numbered: DataFrame,
    describe: Callable[[np.ndarray, np.ndarray], dict[str, object]],
    columns: str,
) -> DataFrame:
    """Each text's id, with the `columns` that `describe` derives from its trigram hashes."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["grams"].map(len).to_numpy()
            hashes = np.concatenate(batch["grams"].to_numpy()).view(np.uint64)
            yield pd.DataFrame(
                {"id": batch["id"], **describe(hashes, np.cumsum(sizes) - sizes)}
            )

    hashed = numbered.select(
        "id",
        F.transform(trigrams("text"), lambda gram: F.xxhash64(gram)).alias("grams"),
    )
    return hashed.mapInPandas(sketch, f"id bigint, {columns}")


def _find_shared_buckets(
    numbered: DataFrame, banding: Banding, member_count: int
) -> DataFrame:
    """The id, size and bitmap of each member of a `bucket` that has several, and their `count`.

    Most buckets have one member, so they are counted on bare ids, and only the rest get their bitmaps.
    """
    spread = partition_by(numbered, ["id"], member_count)
    keys = _compute_sketches(
        spread, partial(_compute_band_keys, banding=banding), "buckets array<bigint>"
    )
    members = partition_by(
        keys.selectExpr("id", "explode(buckets) AS bucket"), ["bucket"], member_count
    )
    shared = members.selectExpr(
        "*", "count(*) OVER (PARTITION BY bucket) AS count"
    ).where("count > 1")
    bitmaps = _compute_sketches(
        spread,
        _compute_bitmaps,
        ", ".join(["size int", *(f"{name} bigint" for name in _BITMAP)]),
    )
    return partition_by(shared, ["id"], member_count).join(bitmaps.hint("merge"), "id")


def _generate_candidate_pairs(
    members: DataFrame, threshold: float, tile_size: int, member_count: int
) -> DataFrame:
    """Ids `id_a` and `id_b` that share a bucket and that two exact bounds cannot tell apart.

    Sets at the threshold have similar sizes and differ in few trigrams, and their bitmaps differ in
    no more bits than that. Both bounds are part of the join, so chance collisions never become
    rows. A large bucket is cut into tiles, of which every two meet in one task. A member is sent
    once for each tile, so tiles grow beyond `tile_size` once their pairs fill the session's partitions.
    """
    partitions = shuffle_partitions(members.sparkSession)
    tiles = f"least(ceil(count / {tile_size}), {math.ceil(math.sqrt(2 * partitions))})"
    meeting = ["bucket", "tile_a", "tile_b"]
    tiled = (
        members.selectExpr(
            "*",
            f"pmod(xxhash64(id), {tiles}) AS own",
            f"explode(sequence(0, {tiles} - 1)) AS other",
        )
        .selectExpr(
            "* EXCEPT (count, other)",
            "least(own, other) AS tile_a",
            "greatest(own, other) AS tile_b",
        )
        .repartition(max(partitions, required_task_count(member_count)), *meeting)
    )

    allowed = f"(a.size + b.size) * {(1 - threshold) / (1 + threshold)}D + 1e-9"
    differing_bits = " + ".join(f"bit_count(a.{name} ^ b.{name})" for name in _BITMAP)
    # Every condition names both sides, so that these stay alike and read the same shuffle.
    return (
        tiled.alias("a")
        .join(tiled.alias("b").hint("merge"), meeting)
        .where("a.id < b.id AND (a.own != b.own OR tile_a = tile_b)")
        .where(f"abs(a.size - b.size) <= {allowed} AND {differing_bits} <= {allowed}")
        .selectExpr("a.id AS id_a", "b.id AS id_b")
        .distinct()
    )


def _iter_matching_pairs(
    batches: Iterator[pd.DataFrame], threshold: float
) -> Iterator[tuple[str, str, float]]:
    """The pairs that reach the threshold. The texts come first, each in a row that holds its id twice."""
    texts, grams, numbers = {}, {}, {}
    for batch in batches:
        for id_a, id_b, text in batch.itertuples(index=False, name=None):
            if id_a == id_b:
                distinct = {text[at : at + 3] for at in range(len(text) - 2)}
                texts[id_a], grams[id_a] = text, tuple(
                    numbers.setdefault(gram, len(numbers)) for gram in distinct
                )
                continue
            shared = len(set(grams[id_a]).intersection(grams[id_b]))
            similarity = shared / (len(grams[id_a]) + len(grams[id_b]) - shared)
            if similarity >= threshold:
                yield *sorted((texts[id_a], texts[id_b])), similarity


def _verify_candidates(
    pairs: DataFrame, numbered: DataFrame, threshold: float
) -> DataFrame:
    """The texts and exact similarity of the candidates that reach the threshold.

    Joining the texts to the pairs would shuffle each text once for every partner. Instead the ids are
    dealt into blocks, every two blocks have a task, and a text is sent once to each task that needs it.
    """

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in batched(
            _iter_matching_pairs(batches, threshold), _PAIRS_PER_BATCH
        ):
            yield pd.DataFrame(list(found), columns=["text_a", "text_b", "similarity"])

    wanted = max(
        pairs.count() / _PAIRS_PER_TASK,
        pairs.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = math.ceil(math.sqrt(2 * wanted))
    both = f"pmod(xxhash64(id_a), {blocks}), pmod(xxhash64(id_b), {blocks})"
    routed = pairs.selectExpr(
        "*",
        f"int(greatest({both}) * (greatest({both}) + 1) DIV 2 + least({both})) AS task",
    )
    needed = routed.selectExpr("task", "explode(array(id_a, id_b)) AS id").distinct()
    texts = needed.join(numbered.hint("merge"), "id").selectExpr(
        "task", "id AS id_a", "id AS id_b", "text"
    )
    return (
        texts.unionByName(routed, allowMissingColumns=True)
        .repartitionById(blocks * (blocks + 1) // 2, "task")
        .sortWithinPartitions(F.isnull("text"))
        .drop("task")
        .mapInPandas(verify, "text_a string, text_b string, similarity double")
    )


def find_similar_pairs(
    texts: DataFrame, threshold: float, miss_rate: float = 0.002, tile_size: int = 2000
) -> DataFrame:
    """`text_a`, `text_b` and their `similarity`, for distinct values of `text` at or above the threshold.

    Every pair returned is verified on the whole texts. A qualifying pair is missed with a chance of
    at most `miss_rate`, and the same input always gives the same pairs. Texts of fewer than three
    characters are ignored.
    """
    distinct = texts.select("text").where("length(text) >= 3").distinct()
    numbered = checkpoint(distinct.withColumn("id", F.monotonically_increasing_id()))
    text_count = numbered.count()
    banding = Banding.fitting(text_count, threshold, miss_rate)
    member_count = text_count * banding.bands
    pairs = _generate_candidate_pairs(
        _find_shared_buckets(numbered, banding, member_count),
        threshold,
        tile_size,
        member_count,
    )
    return _verify_candidates(
        materialize_scratch_table(pairs, "candidates"), numbered, threshold
    )
