"""Score rows with a fitted linear model and evaluate its predictions against a baseline."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit

from tieout.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Task completion order affects the last digits of fitted coefficients. Rounding keeps results reproducible.
_ROUNDING_DIGITS = 6


@dataclass(frozen=True)
class Backtest:
    """Predictions for a period with known outcomes, and the mean squared errors (``None`` if there are no rows)."""

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None


def linear_score(
    model: GeneralizedLinearRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the linear predictor of a fitted MLlib model as a native column expression."""
    terms = (
        round(float(weight), _ROUNDING_DIGITS) * x
        for weight, x in zip(model.coefficients, features, strict=True)
    )
    return sum(terms, lit(round(model.intercept, _ROUNDING_DIGITS)))


def evaluate_predictions(
    model_name: str, scored: DataFrame, predicted: Column, observed: Column
) -> Backtest:
    """Compute and log the mean squared error of ``predicted`` and of the ``baseline`` column."""
    scored = materialize(scored)
    errors = scored.agg(
        *[
            avg((prediction - observed) ** 2)
            for prediction in (predicted, col("baseline"))
        ]
    ).first()
    logger.info(
        "%s: mean squared error %s, against %s for the baseline", model_name, *errors
    )
    return Backtest(scored.drop("baseline"), *errors)
