"""Forecast each account's monthly outflow."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    collect_list,
    explode,
    expm1,
    get,
    greatest,
    least,
    lit,
    log1p,
    map_from_entries,
    months_between,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from tieout.functions.dates import truncate_to_month, posting_day
from tieout.functions.money import is_credit, zero_if_null, sum_or_zero
from tieout.models.scoring import Backtest, evaluate_predictions, linear_score
from tieout.rules import Rules
from tieout.sources.workspace import materialize

_LOOKBACK_MONTHS = 12


def forecast_outflows(entries: DataFrame, month: date, rules: Rules) -> DataFrame:
    """Return a ``forecast`` of total debits in ``month`` for each account id with an entry before that month.

    A single regression across all accounts predicts a month's log outflow from those of the preceding months.
    It is trained only on months before ``month``. ``actual`` is the month-to-date outflow, and ``baseline``
    is the previous month's log outflow.
    """
    histories = materialize(_build_outflow_history(entries, month, rules))
    features = _build_features()
    # Each account contributes one training example per month that began after its first entry.
    training_df = (
        histories.withColumn("months_ago", explode(sequence(lit(1), "age")))
        .filter("months_ago < age")
        .select(
            array_to_vector(array(*features)).alias("features"),
            get("logs", "months_ago").alias("label"),
        )
    )
    predicted = last_month = get("logs", 1)
    if not training_df.isEmpty():
        predicted = linear_score(
            GeneralizedLinearRegression(regParam=0.01).fit(training_df), features
        )
    # Cap the forecast at the account's largest historical monthly outflow.
    upper_bound = array_max(F.slice("logs", 2, col("age")))
    forecast = F.round(expm1(greatest(least(predicted, upper_bound), lit(0.0))), 2)
    return histories.withColumn("months_ago", lit(0)).select(
        "account_id", forecast.alias("forecast"), "actual", last_month.alias("baseline")
    )


def backtest_outflows(entries: DataFrame, month: date, rules: Rules) -> Backtest:
    """Backtest the forecast on a completed month. Errors use a log scale so large accounts do not dominate."""
    forecasts = forecast_outflows(entries, month, rules)
    return evaluate_predictions(
        "outflow forecast", forecasts, log1p("forecast"), log1p("actual")
    )


def _build_outflow_history(entries: DataFrame, month: date, rules: Rules) -> DataFrame:
    """Return each account's ``age`` in months and ``logs``, where element *k* is ln(1 + outflow *k* months earlier)."""
    months_ago = months_between(lit(month.replace(day=1)), "month").cast("int")
    payment = when(~is_credit(rules) & (col("amount") > 0), col("amount"))
    account_outflows = (
        entries.filter("account_id IS NOT NULL")
        .groupBy("account_id", truncate_to_month(posting_day()).alias("month"))
        .agg(sum_or_zero(payment).alias("outflow"))
        .filter(col("month") <= month)
        .groupBy("account_id")
        .agg(
            F.max(months_ago).alias("age"),
            map_from_entries(collect_list(struct(months_ago, "outflow"))).alias(
                "outflows"
            ),
        )
    )

    def get_outflow(lag: Column) -> Column:
        return zero_if_null(try_element_at("outflows", lag))

    log_outflows = transform(
        sequence(lit(0), col("age") + _LOOKBACK_MONTHS),
        lambda lag: log1p(get_outflow(lag)),
    )
    return account_outflows.filter("age > 0").select(
        "account_id",
        "age",
        log_outflows.alias("logs"),
        get_outflow(lit(0)).alias("actual"),
    )


def _build_features() -> list[Column]:
    """Build lag and trailing mean features as of the start of the month given by ``months_ago``."""
    months_ago = col("months_ago")

    def trailing_mean(months: int) -> Column:
        window_size = least(lit(months), col("age") - months_ago)
        return (
            aggregate(
                F.slice("logs", months_ago + 2, window_size),
                lit(0.0),
                lambda acc, x: acc + x,
            )
            / window_size
        )

    lag_features = [get("logs", months_ago + lag) for lag in (1, 2, _LOOKBACK_MONTHS)]
    return [*lag_features, *map(trailing_mean, (3, 6, _LOOKBACK_MONTHS))]
