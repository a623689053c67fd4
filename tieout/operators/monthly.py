"""The month-end close: stored monthly bank balances, the ledger roll-forward and late restatements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    struct,
    when,
)

from tieout.functions.dates import (
    last_month_end,
    truncate_to_month,
    month_range,
    posting_day,
)
from tieout.functions.money import (
    credits_and_debits,
    is_within_tolerance,
    zero_if_null,
    signed_amount,
    total,
    sum_or_zero,
)
from tieout.functions.text import remove_hyphens
from tieout.functions.windows import so_far
from tieout.operators.accounts import account_numbers
from tieout.operators.comparison import difference
from tieout.operators.skew import join_summary
from tieout.rules import Rules


def monthly_bank_totals(
    balances: DataFrame,
    accounts: DataFrame,
    active_accounts: DataFrame,
    rules: Rules,
    normalize_keys: bool = False,
) -> DataFrame:
    """Sum the stored monthly bank balances of active accounts by account number and period.

    ``active_accounts`` holds account numbers without hyphens. A hyphenated number in ``accounts`` never
    matches unless ``normalize_keys`` is set to strip hyphens from the join key.
    """
    account_lookup = account_numbers(accounts).filter("account_number IS NOT NULL")
    if normalize_keys:
        account_lookup = account_lookup.withColumn(
            "account_number", remove_hyphens("account_number")
        )
    active_ids = join_summary(
        account_lookup,
        active_accounts.select("account_number").distinct(),
        ["account_number"],
    )
    return (
        balances.filter(col("period") >= rules.active_since)
        .groupBy("account_id", "period")
        .agg(F.sum("bank_balance").alias("bank_balance"))
        .join(active_ids, "account_id")
        .groupBy("account_number", "period")
        .agg(total("bank_balance").alias("total"))
    )


def ledger_rollforward(entries: DataFrame, rules: Rules) -> DataFrame:
    """Compute opening balance, credits, debits and closing balance per account ID and month, through the as-of month."""
    month = col("month")
    as_of_month = lit(rules.as_of.replace(day=1))
    net_movement = col("credits") - col("debits")
    next_month = lead(month).over(Window.partitionBy("account_id").orderBy(month))
    monthly_totals = (
        entries.withColumn("month", truncate_to_month(posting_day()))
        .filter(
            col("account_id").isNotNull() & (month.isNull() | (month <= as_of_month))
        )
        .groupBy("account_id", month)
        .agg(*credits_and_debits(rules))
        .withColumn("closing", F.sum(net_movement).over(so_far(["account_id"], month)))
        .withColumn("quiet_through", coalesce(add_months(next_month, -1), as_of_month))
    )
    # Undated entries are already included in the closing balances; the explode drops their null-month row.
    all_months = monthly_totals.withColumn(
        "shown", explode(month_range(month, col("quiet_through")))
    )
    zero_filled = all_months.withColumns(
        {
            side: when(col("shown") == month, col(side)).otherwise(0)
            for side in ("credits", "debits")
        }
    )
    opening = (col("closing") - net_movement).alias("opening")
    return zero_filled.select(
        "account_id",
        col("shown").alias("month"),
        opening,
        "credits",
        "debits",
        "closing",
    )


def month_end_reconciliation(
    balances: DataFrame, entries: DataFrame, rules: Rules
) -> DataFrame:
    """Compare the latest stored bank balance per account ID and month with the month-end ledger balance."""
    latest_balances = (
        balances.dropna(subset=["account_id", "bank_balance"])
        .filter(col("period") >= rules.active_since)
        .groupBy("account_id", truncate_to_month("period").alias("month"))
        .agg(
            F.max(struct("period", "bank_balance"))["bank_balance"].alias(
                "bank_balance"
            )
        )
    )
    ledger_movements = entries.groupBy(
        "account_id", truncate_to_month(posting_day()).alias("month")
    ).agg(F.sum(signed_amount(rules)).alias("net"))
    # The default range frame includes all rows of the current month, both ledger and bank.
    running_window = Window.partitionBy("account_id").orderBy("month")
    return (
        latest_balances.unionByName(ledger_movements, allowMissingColumns=True)
        .withColumn("ledger_balance", zero_if_null(F.sum("net").over(running_window)))
        .filter("bank_balance IS NOT NULL")
        .drop("net")
        .withColumn("difference", difference())
        .withColumn("matched", is_within_tolerance(col("difference"), rules))
    )


def backdated_restatements(entries: DataFrame, rules: Rules) -> DataFrame:
    """Compute how entries recorded after month end changed the closing balance, per account ID and completed month."""
    first_affected = truncate_to_month(greatest(posting_day(), lit(rules.active_since)))
    last_affected = least(
        date_sub(truncate_to_month(col("recorded_at").cast("date")), 1),
        lit(last_month_end(rules.as_of)),
    )
    # Pre-aggregate late entries that affect the same range of months before exploding to one row per month.
    affected_ranges = (
        entries.dropna(subset=["account_id", "posted_at", "recorded_at"])
        .filter(first_affected <= last_affected)
        .groupBy(
            "account_id", first_affected.alias("first"), last_affected.alias("last")
        )
        .agg(
            count("*").alias("entries"),
            F.sum(signed_amount(rules)).alias("net"),
            F.max("recorded_at").alias("recorded_at"),
        )
    )
    return (
        affected_ranges.withColumn(
            "month", explode(month_range(col("first"), col("last")))
        )
        .groupBy("account_id", "month")
        .agg(
            F.sum("entries").alias("late_entries"),
            sum_or_zero("net").alias("restated_by"),
            F.max("recorded_at").alias("settled_at"),
        )
    )
