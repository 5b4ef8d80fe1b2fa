"""Select each provider's latest rating.

The most recent date takes precedence, even if its rating is null, and old ratings never expire. Same-day
ties are broken by `rating_source` ascending, then rating descending, then review count descending.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermap.functions.dates import calendar_date
from tiermap.operators.ranking import HOT_KEY_ROWS, number_per_key

LATEST_RATING = {
    "provider_id": "string",
    "rating": "double",
    "reviews_count": "bigint",
    "rating_source": "string",
    "fetched_at": "date",
}

# A struct whose ascending order matches `recency_order`, with the rating's values as trailing fields.
# The latest rating is then a plain `min`, which also works as a running window and in streams.
RATING_SORT_KEY = """struct(
    fetched_at IS NULL AS undated, -unix_date(date(fetched_at)) AS age, rating_source,
    rating IS NULL AS unrated, -rating AS lower_rating,
    reviews_count IS NULL AS uncounted, ~reviews_count AS fewer_reviews,
    rating, reviews_count, fetched_at
)"""

# Packs the date, the rating in hundredths and the review count into one integer, whose maximum is the
# latest rating within a `rating_source`. Nulls sort lowest in each component. The result is null for
# the few ratings that cannot be encoded.
_PRECEDENCE = """CASE
    WHEN (isnan(rating) OR rating BETWEEN 0 AND 5 AND rint(rating * 100) / 100 = rating) IS NOT FALSE
        AND (reviews_count BETWEEN 0 AND 999998) IS NOT FALSE
    THEN nvl(unix_date(date(fetched_at)), -3000000000L) * 1000000000
        + nvl(bigint(rint(nanvl(rating, NULL) * 100)) + 1, 0) * 1000000
        + nvl(reviews_count + 1, 0)
END"""


def nan_ratings_to_null(ratings: DataFrame) -> DataFrame:
    """Replace NaN ratings with null, since Spark sorts NaN above every number."""
    return ratings.withColumn("rating", F.expr("nanvl(rating, NULL)"))


def same_day_order() -> list[Column]:
    """Return the tie-break order for a provider's ratings on the same day, highest priority first."""
    return [
        F.asc_nulls_first("rating_source"),
        F.desc_nulls_last("rating"),
        F.desc_nulls_last("reviews_count"),
    ]


def recency_order() -> list[Column]:
    """Return the sort order for all of a provider's ratings, latest first."""
    return [F.desc_nulls_last(calendar_date(F.col("fetched_at"))), *same_day_order()]


def latest_rating_candidates(ratings: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate to the latest rating per key and source, plus any ratings that `_PRECEDENCE` cannot encode.

    Spark needs a sort aggregate for the minimum of a struct, but can use a hash aggregate for the maximum
    of a number. Pre-aggregating a long history this way halves the work of `min_rating_sort_key`.
    """
    value_columns = ["rating", "reviews_count", "fetched_at"]
    precedence = F.col("precedence")
    return (
        ratings.withColumn("precedence", F.expr(_PRECEDENCE))
        .groupBy(
            *keys,
            "rating_source",
            F.when(precedence.isNull(), F.struct(*value_columns)).alias("unusual"),
        )
        .agg(
            *(
                F.max_by(name, F.zeroifnull(precedence)).alias(name)
                for name in value_columns
            )
        )
        .drop("unusual")
    )


def min_rating_sort_key(ratings: DataFrame, *keys: str) -> DataFrame:
    """Return the latest rating's sort key per key as `standing`. Each input partition shuffles one row per key."""
    return (
        nan_ratings_to_null(ratings)
        .groupBy(*keys)
        .agg(F.expr(f"min({RATING_SORT_KEY}) AS standing"))
    )


def unpack_rating_sort_key(df: DataFrame) -> DataFrame:
    """Replace the `standing` struct with the rating columns it contains."""
    rating_fields = [
        f"standing.{name}" for name in LATEST_RATING if name != "provider_id"
    ]
    return df.selectExpr("* EXCEPT (standing)", *rating_fields)


def latest_ratings(history: DataFrame) -> DataFrame:
    """Return each provider's latest rating. Rows with a null provider id form one group."""
    return unpack_rating_sort_key(
        min_rating_sort_key(
            latest_rating_candidates(history, "provider_id"), "provider_id"
        )
    )


def rank_by_recency(history: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Add a row number `rn` to each provider's ratings, ordered from latest to oldest."""
    ratings = nan_ratings_to_null(history.select(*LATEST_RATING))
    return number_per_key(ratings, ["provider_id"], recency_order(), "rn", hot_key_rows)
