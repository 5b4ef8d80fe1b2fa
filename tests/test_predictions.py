"""Tests for model accuracy on held-out data and for data leakage."""

import statistics

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_rows, frame, collect_rows
from tiermap.operators.classifiers import with_probability
from tiermap.operators.runs import current_run_date, newest_run
from tiermap.plans.predictions import queries
from tiermap.plans.predictions.categories import predict_categories
from tiermap.plans.predictions.matches import predict_match_correct
from tiermap.plans.predictions.outlook import (
    HORIZON_DAYS,
    forecast_review_counts,
    predict_tier_drop,
)
from tiermap.schemas import string_columns
from tiermap.sources.tables import read_table
from tiermap.sql_text import load_sql


def roc_auc(scored_df):
    """Return the ROC AUC: the probability that a positive example scores higher than a negative one."""
    rows = scored_df.collect()
    positives, negatives = (
        [score for label, score in rows if label is target] for target in (True, False)
    )
    assert len(positives) >= 15 and len(negatives) >= 40
    return statistics.mean((a > b) + (a == b) / 2 for a in positives for b in negatives)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("query", "facts", "predictions", "is_valid"),
    [
        (
            queries.predict_category,
            "given_categories",
            ["predicted_category", "confidence"],
            "confidence <= 1",
        ),
        (
            queries.predict_match_correct,
            "match_verdicts",
            ["probability"],
            "probability BETWEEN 0 AND 1",
        ),
        (
            queries.predict_tier_drop,
            "tier_drops",
            ["probability"],
            "probability BETWEEN 0 AND 1",
        ),
        (
            queries.forecast_review_counts,
            "review_outcomes",
            ["forecast"],
            "forecast BETWEEN 0 AND 1e300",
        ),
    ],
)
def test_every_row_gets_valid_prediction(
    spark, request, folder, query, facts, predictions, is_valid
):
    data_dir = request.getfixturevalue(folder)
    result = query(spark, data_dir)
    assert_matches_sql(result.drop(*predictions), data_dir, load_sql(facts))
    assert result.filter(f"({is_valid}) IS NOT TRUE").isEmpty()


def test_category_accuracy(spark, sample_dir):
    predicted = queries.predict_category(spark, sample_dir)
    assert (
        predicted.selectExpr("avg(int(given_category = predicted_category))").first()[0]
        >= 0.6
    )


def test_category_prediction_ignores_own_label(spark):
    other_rows = [
        ("Oak Yoga", "Yoga"),
        ("Elm Yoga", "yoga "),
        ("Oak Massage", "Massage"),
        ("Ash Massage", "Massage"),
    ]
    predictions = set()
    for category in ("Yoga", "Massage", "One of a kind", None):
        providers = frame(
            spark,
            string_columns("display_name", "category"),
            [*other_rows, ("Fir Yoga", category)],
        )
        predictions.add(
            predict_categories(providers)
            .filter("display_name = 'Fir Yoga'")
            .first()[2:]
        )
    assert [category for category, _ in predictions] == ["yoga"]


def test_match_model_ranks_latest_run_without_label_leakage(spark, sample_dir):
    search_log, labels = (
        read_table(spark, sample_dir, name)
        for name in ("search_responses", "match_labels")
    )
    scored = predict_match_correct(search_log, labels)
    assert roc_auc(scored.select("verdict", "probability")) >= 0.8
    unlabeled = predict_match_correct(
        search_log, labels.join(newest_run(search_log), "request_id", "left_anti")
    )
    assert_rows(unlabeled.drop("verdict"), collect_rows(scored.drop("verdict")))


@pytest.fixture
def two_futures(spark, sample_dir):
    """Return the rating history and a copy with different ratings and review counts after the cutoff."""
    history = read_table(spark, sample_dir, "rating_history")
    is_after_cutoff = F.col("fetched_at") > F.date_sub(
        F.lit(current_run_date(history)), HORIZON_DAYS
    )
    overrides = {
        name: F.when(is_after_cutoff, 1).otherwise(F.col(name))
        for name in ("rating", "reviews_count")
    }
    return history, history.withColumns(overrides)


def test_predicts_tier_drops_without_future_leakage(two_futures):
    original, perturbed = map(predict_tier_drop, two_futures)
    assert roc_auc(original.select("dropped", "probability")) >= 0.7
    assert_rows(perturbed.drop("dropped"), collect_rows(original.drop("dropped")))


def test_review_forecast_beats_naive_baseline_without_future_leakage(two_futures):
    original, perturbed = map(forecast_review_counts, two_futures)
    error_exprs = (
        f"median(abs({name} - actual_count))" for name in ("forecast", "last_known")
    )
    forecast_error, baseline_error = original.selectExpr(*error_exprs).first()
    assert forecast_error <= 0.75 * baseline_error
    assert_rows(
        perturbed.drop("actual_count"), collect_rows(original.drop("actual_count"))
    )


def test_single_class_labels_return_smoothed_prior(spark):
    examples = frame(
        spark, {"x": "int", "label": "boolean"}, [(1, True), (2, True), (3, None)]
    )
    assert_rows(
        with_probability(examples, {"x": "x"}, keep=["x"]),
        [(1, 0.75), (2, 0.75), (3, 0.75)],
    )
