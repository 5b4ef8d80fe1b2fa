"""Quality tier classification and ranking."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiermap.config import DEFAULT_RULES, TIERS


def tier(
    rating: Column,
    reviews: Column,
    gold_rating: Column | float = DEFAULT_RULES.gold_rating,
    gold_reviews: Column | int = DEFAULT_RULES.gold_reviews,
    silver_rating: Column | float = DEFAULT_RULES.silver_rating,
) -> Column:
    """Return Gold if both Gold thresholds are met, Silver if one fails but `silver_rating` is met, else Bronze.

    A null review count follows three-valued logic: 3.5 fails the Gold rating threshold and is Silver,
    while for 4.9 the Gold condition is null, so it falls through to Bronze. A NaN rating is treated as null.
    """
    clean_rating = F.nanvl(rating, F.lit(None))
    is_gold = (clean_rating >= gold_rating) & (reviews >= gold_reviews)
    return (
        F.when(is_gold, "Gold")
        .when(~is_gold & (clean_rating >= silver_rating), "Silver")
        .otherwise("Bronze")
    )


def tier_rank(tier_name: Column) -> Column:
    """Return 1 for Gold, 2 for Silver and 3 for Bronze."""
    return F.find_in_set(tier_name, F.lit(",".join(TIERS)))
