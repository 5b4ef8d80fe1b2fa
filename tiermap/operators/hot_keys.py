"""Detection of hot keys, which have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of keys to collect to the driver and list in a condition.
MAX_LISTED_KEYS = 10_000

# Expected number of sampled rows for a key at the threshold. A key twice that size is almost certain to be detected.
_PROBE_HITS = 100


def hot_key_condition(
    df: DataFrame, keys: Sequence[str], hot_key_threshold: int
) -> Column | None:
    """Return a condition matching keys with more than about `hot_key_threshold` rows, or None if there are none.

    Row counts are estimated from a sample of the key columns, so the shuffle is negligible. Use the
    condition only to choose between two exact methods: it is the same for all rows of a key and
    never null, and it matches every key if there are too many hot keys to list.
    """
    fraction = min(1.0, _PROBE_HITS / hot_key_threshold)
    key_hash = f"xxhash64({', '.join(keys)})"
    sample = df.selectExpr(f"{key_hash} AS key").sample(fraction, seed=0)
    hot_keys = (
        sample.groupBy("key")
        .count()
        .filter(F.col("count") > fraction * hot_key_threshold)
        .take(MAX_LISTED_KEYS + 1)
    )
    if len(hot_keys) > MAX_LISTED_KEYS:
        return F.lit(True)
    return (
        F.expr(f"{key_hash} IN ({', '.join(f'{row.key}L' for row in hot_keys)})")
        if hot_keys
        else None
    )
