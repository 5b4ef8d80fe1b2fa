"""Helpers for selecting runs from tables with a 'YYYY-MM-DD' string `run_date` column."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermap.functions.dates import run_date_or_today


def latest_run_date(df: DataFrame) -> Column:
    """Return the latest run date as a scalar subquery, which Spark can use to prune partitions and row groups."""
    return df.selectExpr("max(run_date)").scalar()


def newest_run(df: DataFrame) -> DataFrame:
    """Return the rows for the latest run date."""
    return df.filter(F.col("run_date") == latest_run_date(df))


def filter_by_run_date(df: DataFrame, run_date: str) -> DataFrame:
    """Return the rows for the given run date."""
    return df.filter(F.col("run_date") == run_date)


def run_dates(df: DataFrame) -> list[str]:
    """Collect the distinct run dates in ascending order. There is at most one per calendar day."""
    return sorted(row.run_date for row in df.select("run_date").distinct().collect())


def current_run_date(df: DataFrame) -> str:
    """Return the latest run date as a string for use in paths, or today's date if `df` is empty."""
    return run_date_or_today(df.selectExpr("max(run_date)").first()[0])


def with_run_labels(
    df: DataFrame, label_cols: Sequence[str], labels: Sequence[Sequence[str | None]]
) -> DataFrame:
    """Add the string columns `label_cols` with an inner join on run date, dropping unlabeled runs.

    Each label is a run date followed by its column values. The labels are broadcast, so their count
    must be bounded by the number of calendar days rather than by data volume.
    """
    names = ["run_date", *label_cols]
    table = pa.table(
        {
            name: pa.array([label[i] for label in labels], pa.string())
            for i, name in enumerate(names)
        }
    )
    return df.join(F.broadcast(df.sparkSession.createDataFrame(table)), "run_date")
