"""Ledger balances computed from signed entries.

Every operator first reduces entries to one row per account, or per account and day, with a partial
aggregate. This removes the data skew caused by high-volume accounts.

For comparison with the bank, an account number's balances are collected into a *timeline*: one row with
``account_number``, ``first_day`` and ``balances``, an array with one element per day from
``first_day``, whose last element also applies to all later days. Bank rows index into it by day,
so the cross product of account numbers and days is never built or shuffled.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from tieout.functions.dates import day_range, posting_day
from tieout.functions.money import signed_amount, total, sum_or_zero
from tieout.functions.windows import day_ordered_window, effective_end_date, so_far
from tieout.operators.accounts import join_account_number, attach_number
from tieout.rules import Rules


def filter_posted_as_of(entries: DataFrame, as_of: date) -> DataFrame:
    """Keep entries posted on or before ``as_of``. Undated entries are always included."""
    return entries.filter(col("posted_at").isNull() | (posting_day() <= as_of))


def daily_net_movement(
    entries: DataFrame, rules: Rules, *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``net_movement``, ``entries`` and ``extra_aggs`` per account ID and day, including null keys."""
    return entries.groupBy("account_id", posting_day().alias("day")).agg(
        total(signed_amount(rules)).alias("net_movement"),
        count("*").alias("entries"),
        *extra_aggs
    )


def running_balance(daily_movements: DataFrame) -> DataFrame:
    """Add a cumulative ``balance`` per account ID to the daily movements. Undated movements sort first."""
    return daily_movements.withColumn(
        "balance", F.sum("net_movement").over(so_far(["account_id"], "day"))
    )


def account_totals(entries: DataFrame, rules: Rules) -> DataFrame:
    """Compute ``last_movement_date`` and ``ledger_balance`` per account ID, including future-dated entries."""
    return entries.groupBy("account_id").agg(
        F.max("posted_at").cast("date").alias("last_movement_date"),
        total(signed_amount(rules)).alias("ledger_balance"),
    )


def current_balance(totals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roll up :func:`account_totals` by account number, excluding IDs with no dated entry."""
    return (
        join_account_number(totals.filter("last_movement_date IS NOT NULL"), accounts)
        .groupBy("account_number")
        .agg(
            F.max("last_movement_date").alias("last_movement_date"),
            total("ledger_balance").alias("ledger_balance"),
        )
    )


def calendar_start(current_balances: DataFrame, rules: Rules) -> DataFrame:
    """Return one row with ``first_day``: the minimum ``last_movement_date``, but no earlier than the cutoff.

    All account numbers share this calendar. ``first_day`` is null when none of them has a balance.
    """
    # Keeping the balance in the ordering stops Spark from pruning it. The ledger aggregate is then the
    # same one that the balances need, and Spark reuses its shuffle instead of scanning the ledger again.
    min_date = F.min(struct("last_movement_date", "ledger_balance"))[
        "last_movement_date"
    ]
    return current_balances.agg(
        when(min_date < rules.cutoff, rules.cutoff)
        .otherwise(min_date)
        .alias("first_day")
    )


def timeline_days(rules: Rules) -> Column:
    """Return an array of the days from ``first_day`` through the as-of date."""
    return day_range(col("first_day"), lit(rules.as_of))


def calendar_days(current_balances: DataFrame, rules: Rules) -> DataFrame:
    """Return one row for each ``day`` on which current balances are compared with the bank."""
    return calendar_start(current_balances, rules).select(
        explode(timeline_days(rules)).alias("day")
    )


def expand_current_balance(current_balances: DataFrame, rules: Rules) -> DataFrame:
    """Repeat each account number's current balance on every day of the shared calendar."""
    with_first_day = current_balances.withColumn(
        "first_day", calendar_start(current_balances, rules).scalar()
    )
    return with_first_day.select(
        "account_number", explode(timeline_days(rules)).alias("day"), "ledger_balance"
    )


def balance_steps(
    entries: DataFrame, accounts: DataFrame, day: Column, rules: Rules
) -> DataFrame:
    """Compute ``net_movement`` and the running ``ledger_balance`` per account number and ``day`` with entries."""
    net_by_id = entries.groupBy("account_id", day.alias("day")).agg(
        F.sum(signed_amount(rules)).alias("net")
    )
    return (
        attach_number(net_by_id, accounts)
        .groupBy("account_number", "day")
        .agg(sum_or_zero("net").alias("net_movement"))
        .withColumn(
            "ledger_balance",
            F.sum("net_movement").over(so_far(["account_number"], "day")),
        )
    )


def _period_steps(entries: DataFrame, accounts: DataFrame, rules: Rules) -> DataFrame:
    """Compute balance steps for the comparison period, rolling all earlier history into its first day."""
    day = greatest(posting_day(), lit(rules.cutoff))
    return balance_steps(
        filter_posted_as_of(entries, rules.as_of), accounts, day, rules
    )


def historical_balance(
    entries: DataFrame, accounts: DataFrame, rules: Rules
) -> DataFrame:
    """Return each account number's point-in-time balance for every day of the period, from its first entry on."""
    steps = _period_steps(entries, accounts, rules)
    intervals = steps.withColumn(
        "last_day", effective_end_date("account_number", rules.as_of)
    )
    days = day_range(col("day"), col("last_day"))
    return intervals.select(
        "account_number", explode(days).alias("day"), "ledger_balance"
    )


def historical_timeline(
    entries: DataFrame, accounts: DataFrame, rules: Rules
) -> DataFrame:
    """Build a timeline of point-in-time balances per account number. No array is longer than the period."""
    return _collect_timeline(_period_steps(entries, accounts, rules))


def _collect_timeline(steps: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Collect each account number's dated balance steps into one timeline row."""
    run_length = coalesce(
        datediff(lead("day").over(day_ordered_window("account_number")), "day"), lit(1)
    )
    runs = steps.withColumn("repeated", array_repeat("ledger_balance", run_length))
    sorted_runs = sort_array(
        collect_list(when(isnotnull("day"), struct("day", "repeated")))
    )
    return runs.groupBy("account_number").agg(
        F.min("day").alias("first_day"),
        flatten(sorted_runs["repeated"]).alias("balances"),
        *extra_aggs
    )


def combined_timeline(
    entries: DataFrame, accounts: DataFrame, rules: Rules
) -> DataFrame:
    """Build historical timelines with the current mode's ``current_balance``, effective from ``current_from``.

    Both come from the same sums per account ID and day, so the ledger is scanned once.
    """
    clamped_day = greatest(posting_day(), lit(rules.cutoff))
    # Entries after the as-of date get a null day and count only toward the current balance.
    net_by_id = entries.groupBy(
        "account_id", when(clamped_day <= rules.as_of, clamped_day).alias("day")
    ).agg(
        F.sum(signed_amount(rules)).alias("net"), F.max(posting_day()).alias("moved_on")
    )
    has_dated_entry = (
        F.max("moved_on").over(Window.partitionBy("account_id")).isNotNull()
    )
    steps = (
        join_account_number(
            net_by_id.withColumn("counted", when(has_dated_entry, col("net"))), accounts
        )
        .groupBy("account_number", "day")
        .agg(
            sum_or_zero("net").alias("net"),
            total("counted").alias("counted"),
            F.max("moved_on").alias("moved_on"),
        )
    )
    balance = F.sum(when(isnotnull("day"), col("net"))).over(
        so_far(["account_number"], "day")
    )
    current_aggs = [
        F.max("moved_on").alias("last_movement_date"),
        total("counted").alias("ledger_balance"),
    ]
    totals = (
        steps.groupBy("account_number")
        .agg(*current_aggs)
        .filter("last_movement_date IS NOT NULL")
    )
    return (
        _collect_timeline(steps.withColumn("ledger_balance", balance), *current_aggs)
        .withColumn(
            "current_from",
            when(
                isnotnull("last_movement_date"), calendar_start(totals, rules).scalar()
            ),
        )
        .withColumnRenamed("ledger_balance", "current_balance")
    )


def ledger_timeline(
    entries: DataFrame, accounts: DataFrame, rules: Rules, start: Column | None = None
) -> DataFrame:
    """Build the timelines for ``rules.ledger_mode``.

    In current mode, each timeline has a single balance for every day of the shared calendar. Pass the
    calendar's ``start`` when ``entries`` covers only a subset of account numbers.
    """
    if rules.ledger_mode == "historical":
        return historical_timeline(entries, accounts, rules)
    balances = current_balance(account_totals(entries, rules), accounts)
    first_day = calendar_start(balances, rules).scalar() if start is None else start
    return balances.select(
        "account_number",
        first_day.alias("first_day"),
        array("ledger_balance").alias("balances"),
    )


def last_change_date() -> Column:
    """Return the date from which a timeline's balance remains constant."""
    return date_add("first_day", array_size("balances") - 1)


def balance_as_of(day: Column) -> Column:
    """Return a timeline's balance on ``day``, or null before its first day."""
    index = least(datediff(day, "first_day"), array_size("balances") - 1)
    return when(day >= col("first_day"), get("balances", index))
