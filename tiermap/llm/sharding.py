"""Size-balanced sharding with incremental rebalancing.

Each record is hashed to one of a fixed number of virtual slots, and its slot never changes. Only the bytes per slot
are aggregated, and a small, versioned map assigns slots to shards. Rebalancing after data growth or a change in shard
count updates that map, so only the records in reassigned slots have to move.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermap.llm.frames import text_or_empty
from tiermap.operators.ranking import number_per_key
from tiermap.sources.files import FileSystem, escape_glob

VIRTUAL_SLOTS = 4096

# Limits the size of collected and broadcast data, which has one row per slot.
MAX_VIRTUAL_SLOTS = 1 << 20

_UNPLACED = -1


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slot to shard."""

    version: int
    shards: tuple[int, ...]

    def moved_since(self, previous: "SlotMap") -> list[int]:
        """Return the slots that were reassigned to a different shard since a previous version."""
        return [
            slot
            for slot, shard in enumerate(self.shards)
            if shard != previous.shards[slot]
        ]


class SlotMapStore:
    """Parquet store for slot map versions. Each version is published atomically and never modified or deleted."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._files = FileSystem(spark, folder)

    def versions(self) -> list[int]:
        """List the stored versions, oldest first."""
        paths = self._files.glob(f"{escape_glob(self._folder)}/version=*")
        return sorted(int(path.rpartition("=")[2]) for path in paths)

    def load(self, version: int) -> SlotMap:
        """Load the given version of the slot map."""
        entries = self._spark.read.parquet(
            escape_glob(f"{self._folder}/version={version}")
        ).collect()
        return SlotMap(version, tuple(shard for _, shard in sorted(entries)))

    def save(self, slot_map: SlotMap) -> None:
        """Save a new version. Fails if it already exists, e.g. after a concurrent rebalance by another job."""
        with self._files.staging_folder(self._folder) as staging:
            _build_slot_table(self._spark, "shard", np.int32(slot_map.shards)).coalesce(
                1
            ).write.parquet(f"{staging}/map")
            self._files.move_new(
                f"{staging}/map", f"{self._folder}/version={slot_map.version}"
            )


def record_size(text_col: str = "text") -> Column:
    """Return a text's size in a shard: its UTF-8 byte length (0 if null) plus one separator byte."""
    return F.octet_length(text_or_empty(text_col)).cast("bigint") + 1


def number_duplicates(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Number rows with equal `keys` from 1, in arbitrary order. Use the number as a salt to spread them over slots."""
    packed = df.select(F.struct(*keys).alias("key"), F.struct("*").alias("row"))
    return _unpack_row(
        number_per_key(packed, ["key"], ["key"], "number"), output_col, F.col("number")
    )


def _unpack_row(packed: DataFrame, name: str, value: Column) -> DataFrame:
    """Flatten the `row` struct into columns, adding or replacing the column `name` with `value`."""
    return packed.select(F.col("row").withField(name, value).alias("row")).select(
        "row.*"
    )


def _virtual_slot(keys: Sequence[str], slots: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def _build_slot_table(spark: SparkSession, name: str, values: np.ndarray) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"virtual_slot": np.arange(len(values), dtype=np.int32), name: values})
    )


def _with_slot_value(df: DataFrame, name: str, values: np.ndarray) -> DataFrame:
    """Add the column `name` by looking up each row's virtual slot in `values` with a broadcast join."""
    return df.drop(name).join(
        F.broadcast(_build_slot_table(df.sparkSession, name, values)), "virtual_slot"
    )


def _sum_by_slot(df: DataFrame, slot: Column, amount: Column, slots: int) -> np.ndarray:
    totals = np.zeros(slots, np.int64)
    for slot_id, total in (
        df.groupBy(slot).agg(F.coalesce(F.sum(amount), F.lit(0))).collect()
    ):
        totals[slot_id] = total
    return totals


def rebalance_slots(
    shards: Sequence[int], slot_bytes: np.ndarray, n_shards: int, tolerance: float
) -> tuple[int, ...]:
    """Greedily balance shard sizes in bytes while reassigning few slots.

    Slots without a valid shard are assigned, largest first, to the smallest shard. Then the largest shard with a
    movable slot transfers to the smallest shard the slot closest to half their size difference. This repeats until
    all differences are within `tolerance` times the mean shard size, or no move improves the balance.
    """
    shards = np.array(shards)
    is_assigned = (shards >= 0) & (shards < n_shards)
    loads = np.bincount(shards[is_assigned], slot_bytes[is_assigned], n_shards)
    for slot in sorted(
        np.flatnonzero(~is_assigned), key=lambda slot: -slot_bytes[slot]
    ):
        # Assign empty slots round-robin so that future records are distributed evenly.
        shards[slot] = loads.argmin() if slot_bytes[slot] else slot % n_shards
        loads[shards[slot]] += slot_bytes[slot]

    def try_move_slot() -> bool:
        target = loads.argmin()
        for source in np.argsort(-loads, kind="stable"):
            gap = loads[source] - loads[target]
            if gap <= tolerance * loads.mean():
                break
            candidates = np.flatnonzero(
                (shards == source) & (slot_bytes > 0) & (slot_bytes < gap)
            )
            if len(candidates):
                slot = candidates[np.abs(slot_bytes[candidates] - gap / 2).argmin()]
                shards[slot] = target
                loads[[source, target]] += -slot_bytes[slot], slot_bytes[slot]
                return True
        return False

    while try_move_slot():
        pass
    return tuple(shards.tolist())


def rebalance(
    df: DataFrame,
    store: SlotMapStore,
    n_shards: int,
    keys: Sequence[str],
    size: Column,
    slots: int = VIRTUAL_SLOTS,
    tolerance: float = 0.01,
) -> SlotMap:
    """Rebalance the latest slot map using the sizes of all rows, and save it as a new version if it changed.

    `slots` applies only when the store is empty. Rows with equal `keys`, including nulls, share a slot, so use keys
    that are unique per row (salted with `number_duplicates` if needed), or the text alone to co-locate duplicates.
    Slots are never split, so a shard is at least as large as its largest slot. For empty input, unassigned slots are
    distributed round-robin.
    """
    versions = store.versions()
    latest = store.load(versions[-1]) if versions else SlotMap(0, (_UNPLACED,) * slots)
    slots = len(latest.shards)
    if not 0 < n_shards <= slots <= MAX_VIRTUAL_SLOTS:
        raise ValueError(
            f"There must be at least one shard, no fewer slots, and at most {MAX_VIRTUAL_SLOTS} slots"
        )

    shards = rebalance_slots(
        latest.shards,
        _sum_by_slot(df, _virtual_slot(keys, slots), size, slots),
        n_shards,
        tolerance,
    )
    if shards == latest.shards:
        return latest
    updated = SlotMap(latest.version + 1, shards)
    store.save(updated)
    return updated


def assign_shards(df: DataFrame, slot_map: SlotMap, keys: Sequence[str]) -> DataFrame:
    """Add `virtual_slot` and `shard` columns without a shuffle. Duplicate rows are kept and share a shard."""
    with_slots = df.withColumn(
        "virtual_slot", _virtual_slot(keys, len(slot_map.shards))
    )
    return _with_slot_value(with_slots, "shard", np.int32(slot_map.shards))


def assign_shard_positions(
    df: DataFrame, slot_map: SlotMap, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's consecutive, zero-based position within its shard, ordered by virtual slot and then `order_by`.

    Ties are broken arbitrarily. Rows are numbered per slot and offset by the row count of the shard's preceding
    slots, so no task has to sort a whole shard.
    """
    counts = _sum_by_slot(df, F.col("virtual_slot"), F.lit(1), len(slot_map.shards))
    offsets = np.zeros_like(counts)
    shard_counts = dict.fromkeys(slot_map.shards, 0)
    for slot, shard in enumerate(slot_map.shards):
        offsets[slot] = shard_counts[shard]
        shard_counts[shard] += counts[slot]

    packed = df.select(
        "virtual_slot",
        F.struct(*order_by).alias("sort_key"),
        F.struct("*").alias("row"),
    )
    numbered = _with_slot_value(
        number_per_key(packed, ["virtual_slot"], ["sort_key"], "number"),
        "first",
        offsets,
    )
    return _unpack_row(numbered, output_col, F.expr("first + number - 1"))


def write_shards(df: DataFrame, folder: str) -> None:
    """Write Parquet to a new folder, partitioned by shard. Spark splits large shards across multiple tasks."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
