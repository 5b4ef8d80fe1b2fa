"""Data quality gate that runs before the provider map is published."""

import logging

from pyspark.sql import DataFrame

from tiermap.errors import DataQualityError
from tiermap.sources.scratch import checkpoint

log = logging.getLogger(__name__)


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame containing `row_count`."""
    return df.selectExpr("count(*) AS row_count")


def _enforce_minimum(summary_df: DataFrame, min_rows: int) -> int:
    count = summary_df.first().row_count
    if count < min_rows:
        raise DataQualityError(
            f"The map has {count} rows; at least {min_rows} are needed to publish it"
        )
    log.info("The map has %d rows", count)
    return count


def require_min_rows(provider_map_df: DataFrame, min_rows: int = 1) -> int:
    """Return the map's row count, or raise DataQualityError if it is below `min_rows`."""
    return _enforce_minimum(row_count(provider_map_df), min_rows)


def publish_gate(provider_map_df: DataFrame, min_rows: int = 1) -> DataFrame:
    """Apply the same check as `require_min_rows`, but return a single row of data quality metrics.

    Ratings and locations are left-joined, so a map passes even if every lookup failed.
    The additional metrics expose this but never fail the gate.
    """
    summary_df = checkpoint(
        provider_map_df.selectExpr(
            "count(*) AS row_count",
            "count(DISTINCT provider_id) AS provider_count",
            "count_if(provider_id IS NULL) AS null_id_rows",
            "count(provider_id) - count(DISTINCT provider_id) AS surplus_rows",
            "count_if(rating IS NULL) AS unrated_rows",
            "count_if(distance_mi IS NULL) AS unlocated_rows",
            "count_if(within_35_miles) AS nearby_rows",
        )
    )
    _enforce_minimum(summary_df, min_rows)
    return summary_df
