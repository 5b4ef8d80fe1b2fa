"""Provider lists: top providers per category, Gold tier shortfalls and a sample for manual audit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.config import DEFAULT_RULES, Rules
from tiermap.functions.text import normalize_category
from tiermap.functions.tiers import tier_rank
from tiermap.operators.ranking import top_per_key
from tiermap.plans.directory.model import filter_categorized
from tiermap.plans.ratings.signals import ON_STAR_SCALE


def top_providers(providers_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top providers per category within the home market radius, by tier, rating and review count."""
    eligible_df = filter_categorized(providers_df).filter(
        f"within_35_miles AND {ON_STAR_SCALE}"
    )
    order_by = [
        tier_rank(F.col("tier")),
        F.desc("rating"),
        F.desc_nulls_last("reviews_count"),
        "provider_id",
    ]
    return top_per_key(eligible_df, ["category"], order_by, limit, "rank_no").select(
        "category",
        "rank_no",
        "provider_id",
        "display_name",
        "tier",
        "rating",
        "reviews_count",
    )


def gold_shortfalls(directory_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the stars and reviews each non-Gold provider still needs (null if unknown), with a reason code.

    'unknown_reviews' marks providers that meet the Gold rating but are Bronze because their review count is null.
    """
    reason_sql = """CASE
        WHEN stars_needed IS NULL THEN 'unrated'
        WHEN stars_needed > 0 THEN if(reviews_needed > 0, 'rating_and_reviews', 'rating')
        ELSE if(reviews_needed IS NULL, 'unknown_reviews', 'reviews')
    END"""
    rating_gap = f"{rules.gold_rating}D - rating"
    reviews_gap = f"{rules.gold_reviews} - reviews_count"
    return (
        directory_df.filter("provider_id IS NOT NULL AND tier != 'Gold'")
        .selectExpr(
            "provider_id",
            "tier",
            "rating",
            "if(reviews_count < 0, 0, reviews_count) AS reviews_count",
        )
        .distinct()
        .selectExpr(
            "provider_id",
            "tier",
            f"if({rating_gap} < 0, 0, {rating_gap}) AS stars_needed",
            f"if({reviews_gap} < 0, 0, {reviews_gap}) AS reviews_needed",
        )
        .withColumn("reason", F.expr(reason_sql))
    )


def audit_sample(
    directory_df: DataFrame, per_stratum: int = 20, salt: str = "audit:"
) -> DataFrame:
    """Return a provider sample stratified by category and tier, with weights that sum to each stratum's size.

    Providers are selected in order of the SHA-256 hash of the salt and their id, so the sample is
    reproducible in any tool. Providers without a category form their own strata.
    """
    strata_cols = ["category", "tier"]
    population_df = (
        directory_df.filter("provider_id IS NOT NULL")
        .select(
            normalize_category(F.col("category")).alias("category"),
            "tier",
            "provider_id",
        )
        .distinct()
    )
    salted_hash = F.sha2(F.concat(F.lit(salt), "provider_id"), 256)
    sizes_df = population_df.groupBy(*strata_cols).agg(
        F.expr("count(*) AS stratum_size")
    )
    sample_df = top_per_key(
        population_df, strata_cols, [salted_hash], per_stratum, "draw_no"
    ).drop("draw_no")
    return sample_df.join(sizes_df, strata_cols).withColumn(
        "weight", F.expr(f"stratum_size / least(stratum_size, {per_stratum})")
    )
