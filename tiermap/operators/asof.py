"""Forward as-of join that matches each row to the next event with the same key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.operators.joins import join_skewed


def with_next_event(
    df: DataFrame, events: DataFrame, key: str, bucket_width: int
) -> DataFrame:
    """Add an `event` struct (`at`, `event_id`) with the first event for the same key at or after the row's `at`.

    `at` is a bigint on both sides, and ties are broken by the smallest `event_id`. To avoid joining
    each row to all later events, both sides are merged into a timeline with one entry per key and
    timestamp, then split into time buckets (`slot`). Each bucket is scanned by one task and falls
    back to the earliest event in later buckets.
    """
    timeline = (
        events.selectExpr(key, "at", "struct(at, event_id) AS event")
        .unionByName(df.select(key, "at"), allowMissingColumns=True)
        .groupBy(key, "at")
        .agg(F.min("event").alias("event"))
        .withColumn(
            "slot", F.expr(f"(at - pmod(at, {bucket_width})) DIV {bucket_width}")
        )
    )
    lookahead_window = f"OVER (PARTITION BY {key} ORDER BY slot DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    buckets = timeline.groupBy(key, "slot").agg(F.min("event").alias("event"))
    fallbacks = buckets.selectExpr(
        key, "slot", f"min(event) {lookahead_window} AS inherited"
    )
    next_in_bucket = f"min(event) OVER (PARTITION BY {key}, slot ORDER BY at DESC)"
    next_events = timeline.join(fallbacks, [key, "slot"]).selectExpr(
        key, "at", f"coalesce({next_in_bucket}, inherited) AS event"
    )
    return join_skewed(df, next_events, [key, "at"], "left")
