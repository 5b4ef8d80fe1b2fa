"""Predict whether a search's top match is the correct business, using manual labels for training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.config import DEFAULT_RULES, Rules
from tiermap.operators.classifiers import with_probability
from tiermap.operators.runs import latest_run_date
from tiermap.plans.lookup.audit import score_searches

FEATURES = {
    "name_score": "top.score",
    "name_words_asked_for": "try_divide(size(array_intersect(top.named, top.asked)), size(top.named))",
    "name_starts_the_search": "size(top.named) > 0 AND slice(top.asked, 1, size(top.named)) = top.named",
    "same_first_word": "get(top.named, 0) = get(top.asked, 0)",
    "unnamed": "top.named IS NULL",
    "has_rivals": "has_rivals",
    "rival_fits_better": "best.candidate_no > 1",
    "log_distance": "ln(1 + distance_km)",
    "out_of_state": "distance_km > 500",
    "unlocated": "distance_km IS NULL",
    "unrated": "top.rating IS NULL",
}


def majority_verdicts(labels: DataFrame) -> DataFrame:
    """Return the majority-vote `verdict` for each labeled call, or null on a tie."""
    vote_margin = "count_if(is_correct) - count_if(NOT is_correct)"
    return labels.groupBy("request_id").agg(
        F.expr(f"if({vote_margin} = 0, NULL, {vote_margin} > 0) AS verdict")
    )


def predict_match_correct(
    search_log: DataFrame, labels: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the probability that each top match in the latest run is correct, with its `verdict` if labeled.

    The model is trained only on labels from earlier runs, so the latest run's labels form a holdout set.
    """
    examples = (
        score_searches(search_log, rules)
        .join(majority_verdicts(labels), "request_id", "left")
        .withColumn("is_newest", F.col("run_date") == latest_run_date(search_log))
        .selectExpr("*", "top.places_id", "if(is_newest, NULL, verdict) AS label")
    )
    scored = with_probability(
        examples, FEATURES, keep=["request_id", "places_id", "verdict", "is_newest"]
    )
    return scored.filter("is_newest").drop("is_newest")
