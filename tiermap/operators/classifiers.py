"""Classifiers with distributed training and prediction."""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.operators.joins import join_skewed
from tiermap.sources.scratch import checkpoint

# Scores are scaled by this factor and summed as integers, so that sums do not depend on row order.
_FIXED_POINT_SCALE = 1e9


def with_probability(
    examples: DataFrame,
    features: Mapping[str, str],
    keep: Sequence[str],
    reg_param: float = 0.01,
) -> DataFrame:
    """Fit a logistic regression on the labelled rows; return the `keep` columns and the `probability` that `label` is true.

    `features` maps names to numeric or boolean SQL expressions; nulls are treated as 0. Unless both
    classes are present, no model is fitted and every row gets the Laplace-smoothed positive rate.
    """
    feature_cols = {
        f"feature_{name}": F.expr(f"coalesce(double({expr}), 0)")
        for name, expr in features.items()
    }
    feature_df = checkpoint(
        examples.withColumns(feature_cols).select(*keep, "label", *feature_cols)
    )
    positive_count, labelled_count = feature_df.selectExpr(
        "count_if(label)", "count(label)"
    ).first()
    if positive_count in (0, labelled_count):
        return feature_df.select(
            *keep,
            F.lit((positive_count + 1) / (labelled_count + 2)).alias("probability"),
        )

    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(feature_df)
    # Iteratively reweighted least squares (IRLS) converges in a few passes over the data.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=reg_param, maxIter=12, tol=1e-3
    )
    model = regression.fit(
        assembled.filter("label IS NOT NULL").selectExpr(
            "features", "double(label) AS label"
        )
    )
    return model.transform(assembled).selectExpr(
        *keep, "round(prediction, 9) AS probability"
    )


def leave_one_out_bayes(documents: DataFrame, smoothing: float = 20.0) -> DataFrame:
    """Predict each document's label from its tokens and the labels of all other documents.

    `documents` has a unique `id`, an array of distinct non-empty `tokens` and a nullable `label`.
    The result has `id`, `predicted` and `confidence`; a document is omitted if no other document has
    a label. A naive Bayes model consists only of counts, so subtracting a document's own counts gives
    exactly the model trained without it. Each token's label distribution is shrunk towards the class
    prior with a pseudo-count of `smoothing`, which keeps rare tokens from outweighing common ones.
    """
    labelled = documents.filter("label IS NOT NULL").withColumnRenamed(
        "label", "candidate"
    )
    class_sizes = labelled.groupBy("candidate").agg(F.expr("count(*) AS class_size"))
    token_counts = (
        labelled.selectExpr("candidate", "explode(tokens) AS token")
        .groupBy("token", "candidate")
        .count()
    )
    # A document is scored only for the classes that share a token with it. Of the rest, only the largest
    # could be predicted, so the two largest classes are joined to every document through the empty token.
    fallback_classes = (
        class_sizes.orderBy(F.desc("class_size"), "candidate")
        .limit(2)
        .withColumn("token", F.lit(""))
    )
    model = join_skewed(token_counts, class_sizes, ["candidate"]).unionByName(
        fallback_classes, allowMissingColumns=True
    )

    tokens = documents.selectExpr(
        "id", "label", "explode(array_append(tokens, '')) AS token"
    )
    training_size = f"({labelled.count()} - int(label IS NOT NULL))"
    weight = f"ln(1 + (count - int(label <=> candidate)) * {training_size} / ({smoothing}D * prior))"
    scores = (
        join_skewed(tokens, model, ["token"])
        .withColumn("prior", F.expr("class_size - int(label <=> candidate)"))
        .filter("prior > 0")
        .groupBy("id", "label", "candidate", "prior")
        .agg(
            F.expr(
                f"coalesce(sum(bigint({weight} * {_FIXED_POINT_SCALE}D)), 0) / {_FIXED_POINT_SCALE}D AS evidence"
            )
        )
        .selectExpr("*", "ln(prior) + evidence AS score")
        .selectExpr("*", "max(score) OVER (PARTITION BY id) AS best")
    )
    evidence_mass = f"sum(if(evidence > 0, bigint(exp(score - best) * {_FIXED_POINT_SCALE}D), 0)) / {_FIXED_POINT_SCALE}D"
    prior_only_mass = (
        f"({training_size} - sum(if(evidence > 0, prior, 0))) * exp(-best)"
    )
    predictions = scores.groupBy("id", "label", "best").agg(
        F.expr("min(candidate) FILTER (WHERE score = best) AS predicted"),
        F.expr(f"least(1 / ({evidence_mass} + {prior_only_mass}), 1D) AS confidence"),
    )
    return predictions.drop("label", "best")
