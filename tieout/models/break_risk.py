"""Predict which accounts will have a bank reconciliation break a given number of days ahead."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    exp,
    floor,
    lag,
    least,
    lit,
    log10,
    log2,
    unix_date,
    when,
)

from tieout.functions.money import zero_if_null
from tieout.models.scoring import Backtest, evaluate_predictions, linear_score
from tieout.sources.workspace import materialize

_LOOKBACK_DAYS = 28
# Each feature is bucketed into a small integer; see `_build_features`.
_FEATURE_COLUMNS = [
    "streak",
    "booked_since",
    "recent_share",
    "overall_share",
    "flips",
    "activity",
    "size",
]


def predict_breaks(
    differences: DataFrame, as_of_date: date, horizon_days: int = 7
) -> DataFrame:
    """Predict the ``risk`` that each account number is unmatched ``horizon_days`` after ``as_of_date``.

    Scores accounts with a daily difference row on ``as_of_date``, using a logistic regression trained on all earlier
    days whose outcome was known by then. Later rows are never used. ``baseline`` assumes the current state persists.
    """
    history = materialize(
        _build_features(differences.filter(col("day") <= as_of_date), horizon_days)
    )
    unmatched = col("off")
    # Existing and new breaks have different causes, so interaction terms give each state its own coefficients.
    features = [
        unmatched,
        *[
            state * col(name)
            for state in (unmatched, 1 - unmatched)
            for name in _FEATURE_COLUMNS
        ],
    ]
    # Aggregate identical examples into weighted rows, so row count is bounded by feature cardinality, not input size.
    weighted_examples = materialize(
        history.filter("off_later IS NOT NULL")
        .groupBy("off", *_FEATURE_COLUMNS)
        .agg(avg("off_later").alias("label"), count("*").alias("weight"))
    )
    risk = (
        _fit_risk_model(weighted_examples, features)
        if not weighted_examples.isEmpty()
        else unmatched
    )
    current = history.filter(col("day") == as_of_date)
    return current.select(
        "account_number", risk.cast("double").alias("risk"), unmatched.alias("baseline")
    )


def backtest_breaks(
    differences: DataFrame, outcome_day: date, horizon_days: int = 7
) -> Backtest:
    """Evaluate predictions made ``horizon_days`` before ``outcome_day`` against that day's ``unmatched`` status."""
    differences = materialize(differences.drop("bank_balance"))
    risks = predict_breaks(
        differences, outcome_day - timedelta(days=horizon_days), horizon_days
    )
    outcomes = differences.filter(col("day") == outcome_day).selectExpr(
        "account_number", "NOT matched AS unmatched"
    )
    return evaluate_predictions(
        "break risk",
        risks.join(outcomes, "account_number"),
        col("risk"),
        col("unmatched").cast("int"),
    )


def _build_features(differences: DataFrame, horizon_days: int) -> DataFrame:
    """Compute each row's match state, point-in-time features and, where known, the ``off_later`` label.

    ``streak`` measures how long the state has lasted. ``booked_since`` flags whether the ledger balance changed
    in that time, because a break on an account with no postings does not resolve on its own.
    """
    account_window = Window.partitionBy("account_number").orderBy("day_number")
    lookback_window = account_window.rangeBetween(1 - _LOOKBACK_DAYS, 0)
    unmatched = col("off")
    day_number = col("day_number")

    def day_if_changed(col_name: str) -> Column:
        return when(col(col_name) != lag(col_name).over(account_window), day_number)

    last_transition = zero_if_null(F.max("flipped_on").over(account_window))
    last_posting = F.max("booked_on").over(account_window)
    return (
        differences.withColumns(
            {"off": (~col("matched")).cast("int"), "day_number": unix_date("day")}
        )
        .withColumns(
            {
                "flipped_on": day_if_changed("off"),
                "booked_on": day_if_changed("ledger_balance"),
            }
        )
        .select(
            "account_number",
            "day",
            unmatched,
            least(floor(log2(day_number - last_transition + 1)), lit(6)).alias(
                "streak"
            ),
            zero_if_null((last_posting >= last_transition).cast("int")).alias(
                "booked_since"
            ),
            ceil(8 * avg(unmatched).over(lookback_window)).alias("recent_share"),
            ceil(8 * avg(unmatched).over(account_window)).alias("overall_share"),
            least(count("flipped_on").over(lookback_window), lit(5)).alias("flips"),
            floor(log2(count("booked_on").over(lookback_window) + 1)).alias("activity"),
            least(floor(log10(F.abs("difference") + 1)), lit(4)).alias("size"),
            F.max(unmatched)
            .over(account_window.rangeBetween(horizon_days, horizon_days))
            .alias("off_later"),
        )
    )


def _fit_risk_model(weighted_examples: DataFrame, features: list[Column]) -> Column:
    # Smooth labels away from 0 and 1 so the coefficients stay finite when a state never changes.
    training_df = weighted_examples.select(
        array_to_vector(array(*features).cast("array<double>")).alias("features"),
        (0.0005 + 0.999 * col("label")).alias("label"),
        "weight",
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=1e-3, tol=1e-4
    )
    return 1 / (1 + exp(-linear_score(regression.fit(training_df), features)))
