"""Scorecard model: logistic regression on categorical features, with one weight per value."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from crossfoot.workspace import materialize

HASHED_FEATURES = 2**14
# L2 regularization strength, expressed as an equivalent number of training examples.
PRIOR_EXAMPLES = 2.0
MAX_ITERATIONS = 40
# Additional digits are floating-point noise from the order in which tasks sum their gradients.
PROBABILITY_DIGITS = 6


def fit_scorecard(
    training_df: DataFrame, features: Mapping[str, str], label: str
) -> Callable[[DataFrame], DataFrame]:
    """Fit a model for a boolean ``label`` and return a function that adds a ``probability`` column.

    Features and label are SQL expressions. Null or unseen values do not contribute to the score.
    """
    feature_cols = {
        f"_{name}": expr(f"STRING({sql})") for name, sql in features.items()
    }
    # Aggregate identical examples into weighted rows so iterations never rescan the raw data.
    weighted_df = materialize(
        training_df.withColumns(feature_cols)
        .groupBy(*feature_cols, expr(f"DOUBLE({label}) AS label"))
        .agg(count("*").alias("weight"))
        # Sort so that the fit does not depend on the input's partitioning or row order.
        .sortWithinPartitions(*feature_cols, "label")
    )
    sums = weighted_df.selectExpr("sum(weight)", "sum(weight * label)").first()
    num_examples, num_positive = (value or 0 for value in sums)
    if num_positive in (0, num_examples):
        return lambda df: df.withColumn(
            "probability", lit((num_positive + 1) / (num_examples + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=HASHED_FEATURES
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_EXAMPLES / num_examples,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    ).fit(hasher.transform(weighted_df))

    def score(df: DataFrame) -> DataFrame:
        scored_df = model.transform(hasher.transform(df.withColumns(feature_cols)))
        probability = F.round(vector_to_array("probability")[1], PROBABILITY_DIGITS)
        return scored_df.select(*df.columns, probability.alias("probability"))

    return score
