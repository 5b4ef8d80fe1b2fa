"""Predict categories from provider names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.functions.text import normalize_category, words
from tiermap.operators.classifiers import leave_one_out_bayes
from tiermap.sources.scratch import checkpoint


def predict_categories(providers: DataFrame) -> DataFrame:
    """Return each distinct name's most frequent listed category and the category predicted from its tokens.

    Predictions are leave-one-out, so a name's own label is never used. A high-confidence disagreement
    therefore suggests a miscategorized listing, and predictions for unlabeled names impute the category.
    """
    label_sql = "min_by(category, struct(-count, category)) FILTER (WHERE category != '') AS label"
    names = checkpoint(
        providers.filter("trim(display_name) != ''")
        .groupBy(
            "display_name", normalize_category(F.col("category")).alias("category")
        )
        .count()
        .groupBy("display_name")
        .agg(F.expr(label_sql))
        .withColumns(
            {
                "id": F.monotonically_increasing_id(),
                "tokens": F.array_distinct(words(F.col("display_name"))),
            }
        )
    )
    return names.join(leave_one_out_bayes(names), "id", "left").selectExpr(
        "display_name",
        "label AS given_category",
        "predicted AS predicted_category",
        "confidence",
    )
