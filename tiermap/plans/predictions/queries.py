"""Run the models on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tiermap.plans.inputs import current_providers
from tiermap.plans.predictions import categories, matches, outlook
from tiermap.sources.tables import read_table


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and listed category for each current provider name."""
    return categories.predict_categories(current_providers(spark, data_dir))


def predict_match_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each top match in the latest run is the correct business."""
    search_log = read_table(spark, data_dir, "search_responses")
    return matches.predict_match_correct(
        search_log, read_table(spark, data_dir, "match_labels")
    )


def predict_tier_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual tier drops for Gold and Silver providers over the last eight weeks."""
    return outlook.predict_tier_drop(read_table(spark, data_dir, "rating_history"))


def forecast_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual review counts over the last eight weeks."""
    return outlook.forecast_review_counts(read_table(spark, data_dir, "rating_history"))
