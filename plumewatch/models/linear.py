"""Apply a fitted linear model as a plain column expression."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import lit

# Task completion order affects the last digits of a fit. Rounding makes reruns reproducible.
COEFFICIENT_DECIMALS = 6


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Column
) -> Column:
    """Return the intercept plus the dot product of the coefficients and the ``features`` array."""
    score = lit(round(model.intercept, COEFFICIENT_DECIMALS))
    for index, weight in enumerate(model.coefficients.toArray().tolist()):
        score += features[index] * round(weight, COEFFICIENT_DECIMALS)
    return score
