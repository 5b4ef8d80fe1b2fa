"""Data quality checks across the ingested tables, which have no key constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.operators.runs import latest_run_date


def orphan_records(
    snapshots: DataFrame, history: DataFrame, locations: DataFrame
) -> DataFrame:
    """Find provider ids present in the current directory, the ratings or the locations, but not in all three.

    `last_listed` distinguishes providers removed from the directory from ids that were never in it.
    """
    listing_tag = F.when(F.col("run_date") == latest_run_date(snapshots), "listing")
    occurrences = (
        snapshots.select(
            "provider_id",
            listing_tag.alias("seen_in"),
            F.to_date("run_date").alias("listed"),
        )
        .union(history.selectExpr("provider_id", "'rating'", "NULL"))
        .union(locations.selectExpr("provider_id", "'location'", "NULL"))
    )
    count_exprs = [
        f"count_if(seen_in = '{tag}') AS {tag}_rows"
        for tag in ("listing", "rating", "location")
    ]
    return (
        occurrences.filter("provider_id IS NOT NULL")
        .groupBy("provider_id")
        .agg(*map(F.expr, [*count_exprs, "string(max(listed)) AS last_listed"]))
        .filter(
            "least(listing_rows, rating_rows, location_rows) = 0 AND listing_rows + rating_rows + location_rows > 0"
        )
    )


def partition_health(history: DataFrame) -> DataFrame:
    """Count duplicates, missing values, out-of-range values and late-arriving rows in each partition.

    `volume_ratio` is a partition's row count divided by that of the previous partition from the same source.
    """
    quality_checks = {
        "unrated_rows": "rating IS NULL OR isnan(rating)",
        "out_of_range_rows": "nanvl(rating, 0) NOT BETWEEN 0 AND 5 OR reviews_count < 0",
        "late_rows": "delay > 0",
    }
    agg_exprs = [
        "sum(count) AS row_count",
        "count(DISTINCT provider_id) AS provider_count",
        "sum(if(provider_id IS NULL, count, 0)) AS null_id_rows",
        "sum(count - 1) AS repeated_rows",
        *(
            f"sum(if({condition}, count, 0)) AS {name}"
            for name, condition in quality_checks.items()
        ),
        "max(delay) AS max_delay_days",
    ]
    return (
        history.groupBy(*history.columns)
        .count()
        .withColumn("delay", F.expr("datediff(date(run_date), fetched_at)"))
        .groupBy("source", "run_date")
        .agg(*map(F.expr, agg_exprs))
        .withColumn(
            "volume_ratio",
            F.expr(
                "row_count / lag(row_count) OVER (PARTITION BY source ORDER BY run_date)"
            ),
        )
    )
