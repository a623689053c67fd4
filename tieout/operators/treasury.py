"""Treasury views of the rebuilt ledger balances: monthly averages and the daily cash position."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tieout.functions.dates import (
    last_month_end,
    truncate_to_month,
    month_range,
    posting_day,
)
from tieout.functions.money import credits_and_debits, sum_or_zero
from tieout.functions.windows import day_ordered_window, effective_end_date, so_far
from tieout.operators.accounts import is_investment
from tieout.operators.ledger import balance_steps, filter_posted_as_of
from tieout.rules import Rules


def average_daily_balance(
    entries: DataFrame, accounts: DataFrame, rules: Rules
) -> DataFrame:
    """Compute the average balance, minimum balance and overdrawn days per account number and completed month.

    Each balance is weighted by the days it was in effect, so the cost scales with movements rather than days.
    """
    first_month = rules.active_since.replace(day=1)
    last_day = last_month_end(rules.as_of)
    day = col("day")
    balance = col("ledger_balance")
    clamped_day = when(posting_day() < first_month, first_month).otherwise(
        posting_day()
    )
    balance_changes = balance_steps(
        filter_posted_as_of(entries, last_day), accounts, clamped_day, rules
    ).withColumns(
        {
            "through": effective_end_date("account_number", last_day),
            "is_first": lag(day).over(day_ordered_window("account_number")).isNull(),
        }
    )
    interval = struct(day, "through", balance)
    # From the start of the month to an account number's first dated entry, the balance is the sum of its undated entries.
    opening_interval = struct(
        truncate_to_month(day).alias("day"),
        date_sub(day, 1).alias("through"),
        (balance - col("net_movement")).alias("ledger_balance"),
    )
    intervals = balance_changes.select(
        "account_number",
        inline(
            when(col("is_first"), array(opening_interval, interval)).otherwise(
                array(interval)
            )
        ),
    )
    days_in_effect = (
        datediff(least("through", F.last_day("month")), greatest(day, "month")) + 1
    )
    return (
        intervals.withColumn("month", explode(month_range(day, col("through"))))
        .withColumn("days", days_in_effect)
        .groupBy("account_number", "month")
        .agg(
            (F.sum(balance * col("days")).cast("double") / F.sum("days")).alias(
                "average_balance"
            ),
            F.min(balance).alias("lowest_balance"),
            F.sum(when(balance < 0, col("days")).otherwise(0)).alias("overdrawn_days"),
        )
    )


def cash_position(entries: DataFrame, accounts: DataFrame, rules: Rules) -> DataFrame:
    """Compute daily credits, debits and balances for operating accounts, investment accounts and all accounts."""
    opening_day = rules.active_since - timedelta(days=1)
    account_classes = accounts.select(
        "account_id", is_investment(rules).alias("is_investment")
    )
    daily_totals = (
        filter_posted_as_of(entries, rules.as_of)
        .groupBy("account_id", greatest(posting_day(), lit(opening_day)).alias("day"))
        .agg(*credits_and_debits(rules))
        .join(account_classes, "account_id")
    )
    date_spine = (
        entries.sparkSession.tvf.explode(sequence(lit(opening_day), lit(rules.as_of)))
        .toDF("day")
        .withColumn("is_investment", explode(lit([False, True])))
    )
    account_class = when(col("is_investment"), "investment").otherwise("operating")
    return (
        daily_totals.unionByName(date_spine, allowMissingColumns=True)
        .withColumn("account_class", explode(array(account_class, lit("all"))))
        .groupBy("day", "account_class")
        .agg(
            sum_or_zero("credits").alias("credits"),
            sum_or_zero("debits").alias("debits"),
        )
        .withColumn(
            "balance",
            F.sum(col("credits") - col("debits")).over(
                so_far(["account_class"], "day")
            ),
        )
        .filter(col("day") > opening_day)
    )
