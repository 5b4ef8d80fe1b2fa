"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermap.operators.joins import join_skewed
from tiermap.operators.ranking import number_per_key
from tiermap.sources.scratch import checkpoint, materialize_scratch_table


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    resolution: int = 128,
    groups: Column | None = None,
) -> DataFrame:
    """Return the keys and median (`output_col`) of each group with a non-null, finite value. Null keys form groups.

    Spark's built-in `median` collects all values of a group in one task. This function builds a histogram instead, with
    `resolution` buckets per factor of e, and sorts only the buckets that contain a group's median, in parallel. The input
    is read twice and should be cheap to compute.

    `groups` is an optional array of structs, derived from the keys, that lists the groups a row belongs to, as in a cube.
    Only the bucket counts are replicated per group, and the result has the struct fields in place of the keys.
    """
    key_struct = F.struct(*keys)
    bucket = F.floor(F.asinh(value_col) * resolution)
    values = df.filter(f"{value_col} IS NOT NULL").select(
        key_struct.alias("cell"), bucket.alias("bucket"), value_col
    )
    bucket_counts = checkpoint(values.groupBy("cell", "bucket").count()).select(
        "*", "cell.*"
    )
    group_counts = bucket_counts.withColumn(
        "grouped", F.explode(F.array(key_struct) if groups is None else groups)
    )

    median_buckets = (
        group_counts.groupBy("grouped", "bucket")
        .agg(F.sum("count").alias("held"))
        .selectExpr(
            "*",
            "sum(held) OVER (PARTITION BY grouped ORDER BY bucket) - held AS before",
            "sum(held) OVER (PARTITION BY grouped) AS size",
        )
        .selectExpr(
            "grouped",
            "bucket",
            "held",
            "(size + 1) DIV 2 - before AS low",
            "size DIV 2 + 1 - before AS high",
        )
        .filter("high >= 1 AND low <= held")
    )
    # Materialized tables have size statistics, so Spark can broadcast them without first shuffling the other side.
    median_buckets = materialize_scratch_table(median_buckets, "middle-buckets")
    bucket_lookup = join_skewed(
        group_counts.select("grouped", "bucket", "cell"),
        median_buckets,
        ["grouped", "bucket"],
    )
    candidates = checkpoint(
        join_skewed(
            values,
            materialize_scratch_table(bucket_lookup, "middle-cells"),
            ["cell", "bucket"],
        )
    )
    return (
        number_per_key(candidates, ["grouped", "bucket"], [value_col], "place")
        .filter("place IN (low, high)")
        .groupBy("grouped")
        .agg(F.avg(value_col).alias(output_col))
        .select("grouped.*", output_col)
    )
