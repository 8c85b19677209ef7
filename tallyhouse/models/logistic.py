"""Logistic regression that scans its training data only once."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit, rint, when

from tallyhouse.sources.scratch import materialize

# Features are indicators or logarithms, so rounding to the nearest 1/8 has a negligible effect.
_STEPS_PER_UNIT = 8


def fit_probability(training: DataFrame, features: Sequence[Column]) -> Column:
    """Fit the binary `label` on non-null `features` and return the predicted probability column.

    Rows with the same label and rounded features are first aggregated into one weighted row, so
    the optimizer iterates over a small grid instead of the transactions.
    """
    rounded = [
        rint(feature * _STEPS_PER_UNIT) / _STEPS_PER_UNIT for feature in features
    ]
    feature_names = [f"feature_{index}" for index in range(len(features))]
    binned = training.select("label", *rounded).toDF("label", *feature_names)
    grid = materialize(binned.groupBy("label", *feature_names).count(), "training")
    label_counts = dict(grid.groupBy("label").sum("count").collect())
    num_rows = sum(label_counts.values())
    if len(label_counts) < 2:
        # With fewer than two classes, fall back to the Laplace-smoothed base rate.
        return lit((label_counts.get(1, 0) + 1) / (num_rows + 2))

    # L2 regularization of 1 / num_rows keeps the weights finite if the classes are separable.
    regression = LogisticRegression(weightCol="count", regParam=1 / num_rows, tol=1e-5)
    model = regression.fit(
        grid.withColumn("features", array_to_vector(array(*feature_names)))
    )
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    return 1 / (1 + exp(-log_odds))


def indicator(condition: Column) -> Column:
    """Return 1.0 where the condition is true, and 0.0 where it is false or null."""
    return when(condition, 1.0).otherwise(0.0)
