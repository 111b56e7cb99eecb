"""Logistic regression that returns the fitted model as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, exp, lit


def fit_logistic_regression(
    examples: DataFrame,
    label: Column,
    features: Sequence[Column],
    reg_param: float = 0.01,
) -> Column:
    """Fit a model of ``label`` and return a probability expression that can score any rows with the ``features``.

    If the examples do not contain both classes, skip fitting and return the Laplace-smoothed positive rate.
    """
    total_count, positive_count = examples.agg(count("*"), count_if(label)).first()
    if positive_count in (0, total_count):
        return lit((positive_count + 1) / (total_count + 2))
    inputs = [feature.cast("double") for feature in features]
    train_df = examples.select(
        label.cast("double").alias("label"),
        array_to_vector(array(*inputs)).alias("features"),
    )
    model = LogisticRegression(regParam=reg_param, tol=1e-5).fit(train_df)
    log_odds = (
        sum(value * float(weight) for value, weight in zip(inputs, model.coefficients))
        + model.intercept
    )
    return 1 / (1 + exp(-log_odds))
