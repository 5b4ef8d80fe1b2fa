"""Skew-aware top-N selection, deduplication and row numbering that avoid sending a hot key to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiermap.operators.hot_keys import hot_key_condition
from tiermap.operators.joins import join_skewed
from tiermap.operators.partitioning import partition_by
from tiermap.sources.scratch import checkpoint

Order = Sequence[Column | str]

# Keys with more rows than this are treated as hot and numbered across multiple tasks.
HOT_KEY_ROWS = 100_000

# monotonically_increasing_id() stores the row's position within its partition in the lower 33 bits.
POSITION_MASK = (1 << 33) - 1


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the top `limit` rows per key, with a 1-based row number in `rank_col`.

    For limits below spark.sql.optimizer.windowGroupLimitThreshold (1,000), Spark applies the limit
    before the shuffle, so each input partition shuffles at most `limit` rows per key.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(f"{rank_col} <= {limit}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order. Null keys form their own group."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def first_per_step(
    df: DataFrame,
    keys: Sequence[str],
    step_cols: Sequence[str],
    order_by: Order,
    hot_key_threshold: int = 10_000,
) -> DataFrame:
    """Return the first row per key and step (e.g. day). `step_cols` must have low cardinality.

    The result is partitioned by `keys` and sorted by `step_cols`, so downstream windows and aggregations
    over a key's series need no further shuffle. Hot keys are deduplicated before repartitioning.
    The partition count scales with the row count.
    """
    group_cols = [*keys, *step_cols]
    row_count = df.count()
    is_hot = hot_key_condition(df, keys, hot_key_threshold)
    if is_hot is not None:
        df = df.filter(~is_hot).union(
            first_per_key(df.filter(is_hot), group_cols, order_by)
        )
    return first_per_key(partition_by(df, keys, row_count), group_cols, order_by)


def number_all(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a global 1-based bigint row number, using a distributed sort instead of a single-partition window.

    Each range partition numbers its rows locally, offset by the row count of the preceding partitions.
    """
    # Give duplicate rows unique tags so they can be split across range partitions. Sorting
    # first keeps the tags deterministic across task retries.
    tagged_df = df.sortWithinPartitions(*df.columns).withColumn(
        "_tag", F.monotonically_increasing_id()
    )
    partitioned_df = checkpoint(
        tagged_df.repartitionByRange(*order_by, "_tag")
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {POSITION_MASK} AS _row",
        )
    )
    sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offsets_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})"
    return partitioned_df.select(
        *df.columns, F.expr(f"{offsets_sql}[_range] + _row").alias(output_col)
    )


def number_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    hot_key_threshold: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add a 1-based bigint row number within each key. Null keys form their own group.

    Non-skewed keys use a window function. Hot-key rows are numbered globally by `number_all`,
    then offset so that each key starts at 1.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint")
    )
    is_hot = hot_key_condition(df, keys, hot_key_threshold)
    if is_hot is None:
        return df.withColumn(output_col, row_number)

    hot_df = number_all(df.filter(is_hot), [*keys, *order_by], "_overall").withColumn(
        "_key", F.struct(*keys)
    )
    offsets_df = hot_df.groupBy("_key").agg(F.min("_overall").alias("_start"))
    renumbered_df = join_skewed(hot_df, offsets_df, ["_key"]).select(
        *df.columns, F.expr("_overall - _start + 1")
    )
    return df.filter(~is_hot).withColumn(output_col, row_number).union(renumbered_df)
