"""The daily indicator: the share of bank accounts overdue for reconciliation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    element_at,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tieout.functions.dates import timestamp_ntz_literal
from tieout.functions.money import safe_ratio, sum_or_zero
from tieout.operators.accounts import filter_reportable
from tieout.operators.report import reconcile_books
from tieout.rules import Rules
from tieout.sources.books import Books

_AGING_BANDS = {
    "current": "lag_days <= 1",
    "2-7": "lag_days BETWEEN 2 AND 7",
    "8-30": "lag_days BETWEEN 8 AND 30",
    "over_30": "lag_days > 30",
    "never": "lag_days IS NULL",
}


def is_overdue(grace_days: Column | int) -> Column:
    """Return whether an account has never been reconciled or its lag exceeds ``grace_days``. Never null."""
    return col("never_reconciled") | (col("lag_days") > grace_days).eqNullSafe(True)


def with_overdue_ratio(counts: DataFrame) -> DataFrame:
    """Add ``overdue_ratio``, a fraction that is 0 when there are no accounts."""
    return counts.withColumn(
        "overdue_ratio", safe_ratio("overdue_accounts", "total_accounts")
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so every day or variant still appears when the report is empty. Counts ignore it."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).drop("id"), allowMissingColumns=True
    )


def overdue_accounts(report: DataFrame, rules: Rules) -> DataFrame:
    """Filter a report to its overdue rows."""
    return report.filter(is_overdue(rules.grace_days))


def overdue_indicator(report: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate a report to one row of counts. An account number with several names counts once."""
    overdue_flags = report.groupBy("account_number").agg(
        bool_or(is_overdue(rules.grace_days)).alias("overdue")
    )
    return with_overdue_ratio(
        overdue_flags.agg(
            count_if("overdue").alias("overdue_accounts"),
            count("*").alias("total_accounts"),
        )
    )


def indicator_snapshot(
    indicator: DataFrame, rules: Rules, executed_at: datetime
) -> DataFrame:
    """Add the reference date and execution timestamp to the indicator."""
    return indicator.select(
        lit(rules.as_of).alias("reference_date"),
        "*",
        timestamp_ntz_literal(executed_at).alias("executed_at"),
    )


def overdue_aging(books: Books, rules: Rules) -> DataFrame:
    """Count reportable account numbers and sum their latest ledger balances per aging band, including empty bands."""
    latest_balance = element_at("balances", -1)

    def aggregate_band(name: str, in_band: Column) -> Column:
        return struct(
            lit(name).alias("band"),
            count_if(in_band).alias("account_count"),
            safe_ratio(count_if(in_band), count("*")).alias("account_share"),
            sum_or_zero(when(in_band, latest_balance)).alias("ledger_total"),
        )

    bands = array(
        *[
            aggregate_band(name, expr(condition))
            for name, condition in _AGING_BANDS.items()
        ]
    )
    reportable_accounts = filter_reportable(
        reconcile_books(books, rules), books.accounts, rules
    )
    return reportable_accounts.agg(bands.alias("bands")).select(inline("bands"))
