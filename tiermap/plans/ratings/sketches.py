"""Single-pass approximate aggregates over the full history. Only fixed-size sketches are shuffled, never rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MERGE_GROUPS = 512


def approx_distinct_coverage(history: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count rows and estimate distinct providers and places by source and month, by source, and overall.

    HyperLogLog sketches are built per landed partition and unioned for the totals. The
    standard error is about 1 / sqrt(2 ** precision_bits): 0.8% by default.
    """
    aliases = {"provider_id": "provider_estimate", "places_id": "place_estimate"}
    # Hash the IDs first because the sketch skips empty strings.
    sketch_exprs = [
        f"hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {precision_bits}) AS {name}"
        for name in aliases
    ]
    estimate_exprs = [
        f"hll_sketch_estimate(hll_union_agg({name})) AS {alias}"
        for name, alias in aliases.items()
    ]
    return (
        history.groupBy("source", "run_date")
        .agg(*map(F.expr, ["count(*) AS row_count", *sketch_exprs]))
        .withColumn("month_start", F.trunc("run_date", "month"))
        .rollup("source", "month_start")
        .agg(*map(F.expr, ["sum(row_count) AS row_count", *estimate_exprs]))
    )


def approx_review_quantiles(
    history: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate rating and review count percentiles per source, with a rank error of at most 1 / accuracy."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        history.selectExpr("source", "rating", "double(reviews_count) AS reviews_count")
        .unpivot("source", ["rating", "reviews_count"], "metric", "value")
        .filter("value IS NOT NULL AND NOT isnan(value)")
        .groupBy("source", "metric")
        .agg(
            F.expr("count(*) AS value_count"),
            F.percentile_approx("value", quantiles, accuracy).alias("estimates"),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates")).alias(
                "pct", "estimate"
            ),
        )
        .select("source", "metric", "pct", "value_count", "estimate")
    )


def approx_frequent_places(history: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all places with at least `min_share` of the non-null `places_id` rows, and none below half that share.

    The frequent-items sketch is sized to keep the count error below a fifth of `min_share`,
    and the threshold is the midpoint of the two bounds. Per-partition sketches are merged
    in two stages, so the final task receives at most `_MERGE_GROUPS` sketches.
    """
    top_k = int(2 / min_share) + 1
    capacity = int(20 / min_share)
    # Spark cannot merge an empty set of sketches, so add a null row to keep the input non-empty.
    placeholder_row = history.sparkSession.sql("SELECT string(NULL) AS places_id")
    return (
        history.filter("places_id IS NOT NULL")
        .select("places_id")
        .union(placeholder_row)
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(places_id, {capacity}) AS sketch"),
            F.count("places_id").alias("rows"),
        )
        .selectExpr(
            f"approx_top_k_combine(sketch, {capacity}) AS sketch",
            "sum(rows) AS total_rows",
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k + 1})) AS (places_id, row_estimate)",
            "total_rows",
        )
        .filter(
            f"places_id IS NOT NULL AND row_estimate >= {0.75 * min_share} * total_rows"
        )
    )
