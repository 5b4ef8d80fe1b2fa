"""Provider rankings within each category, without the hard review-count cutoff used for tiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiermap.config import DEFAULT_RULES
from tiermap.operators.joins import join_skewed
from tiermap.plans.directory.model import filter_categorized
from tiermap.plans.ratings.signals import ON_STAR_SCALE
from tiermap.sources.scratch import checkpoint

# Quantize ratings to thousandths of a star. This makes sums independent of row order and limits
# each category to 4,001 distinct scores, regardless of its provider count.
_STEPS_PER_STAR = 1000


def _with_score(rated_df: DataFrame, prior_reviews: int) -> DataFrame:
    """Add `score`, a Bayesian average that counts the category mean as `prior_reviews` additional reviews."""
    scaled_rating = F.rint(F.col("rating") * _STEPS_PER_STAR)
    means_df = rated_df.groupBy("category").agg(F.avg(scaled_rating).alias("mean"))
    reviews = F.greatest(F.col("reviews_count").cast("double"), F.lit(0.0))
    score = (
        F.rint(
            (reviews * scaled_rating + prior_reviews * F.col("mean"))
            / (reviews + prior_reviews)
        )
        / _STEPS_PER_STAR
    )
    return join_skewed(rated_df, means_df, ["category"]).select(
        *rated_df.columns, score.alias("score")
    )


def category_standings(
    directory_df: DataFrame, prior_reviews: int = DEFAULT_RULES.gold_reviews
) -> DataFrame:
    """Return each rated provider's `score`, with its `rank_no` and `percentile` within its category.

    The score is a Bayesian average, so 5.0 from two reviews does not outrank 4.8 from two hundred.
    Null review counts are treated as zero. Ties share a rank, and the percentile is the percentage of the
    category with a lower score. Ranks are derived from per-score counts to avoid sorting whole categories.
    """
    eligible_df = filter_categorized(directory_df).filter(
        f"provider_id IS NOT NULL AND {ON_STAR_SCALE}"
    )
    rated_df = checkpoint(
        eligible_df.select(
            "category", "provider_id", "tier", "rating", "reviews_count"
        ).distinct()
    )
    scored_df = _with_score(rated_df, prior_reviews)

    category_window = Window.partitionBy("category")
    category_size = F.sum("count").over(category_window)
    cumulative_count = F.sum("count").over(category_window.orderBy(F.desc("score")))
    ranks_df = (
        scored_df.groupBy("category", "score")
        .count()
        .withColumn("rank_no", cumulative_count - F.col("count") + 1)
        .withColumn(
            "percentile", 100 * (category_size - cumulative_count) / category_size
        )
    )
    return join_skewed(scored_df, ranks_df, ["category", "score"]).select(
        *scored_df.columns, "rank_no", "percentile"
    )
