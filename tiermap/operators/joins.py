"""Equi-joins that handle data skew caused by hot keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermap.operators.hot_keys import hot_key_condition
from tiermap.session import fits_in_one_task

# A key with more rows than this across both sides of a join justifies the extra shuffles that let Spark split it.
HOT_JOIN_ROWS = 10_000

_SALTS = 64


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with a plan that lets adaptive query execution (AQE) split hot keys across tasks.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and no downstream
    operator relies on the join's partitioning. An input that was just aggregated by the key, or a
    second join on it, silently disables the optimization. Adding a hash of the keys to the join keys
    forces dedicated shuffles for the join. Spark still broadcasts a side that it measures to be small.

    Inner joins can be split on both sides; left, semi and anti joins only on the left.
    """
    key_hash = F.xxhash64(*keys)
    left = left.withColumn("_route", key_hash)
    right = right.withColumn("_route", key_hash)
    return left.join(right, ["_route", *keys], how).drop("_route")


def detect_hot_join_keys(keys: Sequence[str], *inputs: DataFrame) -> Column | None:
    """Return the `hot_key_condition` for the union of a join's inputs, from a sample of their key columns.

    Sampling is skipped if the inputs are so small that Spark would process them in one task anyway.
    """
    if fits_in_one_task(*inputs):
        return None
    return hot_key_condition(
        reduce(DataFrame.union, (df.select(*keys) for df in inputs)),
        keys,
        HOT_JOIN_ROWS,
    )


def left_join_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str], is_hot: Column | None
) -> DataFrame:
    """Left join to a right side with one row per key. Without hot keys, both sides' partitioning is reused.

    Hot keys are salted, because AQE detects skew by compressed size and would miss a key whose rows compress well.
    """
    if is_hot is None:
        return left.join(right, list(keys), "left")
    num_salts = F.when(is_hot, _SALTS).otherwise(1)
    salted_left = left.withColumn("_salt", F.pmod(F.hash(*left.columns), num_salts))
    replicated_right = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_left.join(replicated_right, [*keys, "_salt"], "left").drop("_salt")


def left_join_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], is_hot: Column | None
) -> DataFrame:
    """Left join where the hot keys, as found by `detect_hot_join_keys`, may also skew the right side.

    Non-hot keys use a plain join. Spark never splits the right side of a left outer join, so hot keys use an
    inner join, unioned with their unmatched left rows. The inputs are read more than once only if there are hot keys.
    """
    if is_hot is None:
        return left.join(right, list(keys), "left")
    non_hot_joined = left.filter(~is_hot).join(
        right.filter(~is_hot), list(keys), "left"
    )
    left = left.filter(is_hot)
    right = right.filter(is_hot)
    unmatched = join_skewed(left, right.select(*keys).distinct(), keys, "left_anti")
    return non_hot_joined.unionByName(join_skewed(left, right, keys)).unionByName(
        unmatched, allowMissingColumns=True
    )
