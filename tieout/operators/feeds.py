"""Bank feed quality checks: balance precedence, conflicts, stale feeds and missing statement lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    explode,
    greatest,
    lag,
    lit,
    struct,
    when,
)

from tieout.functions.dates import (
    business_day_on_or_after,
    business_day_on_or_before,
    business_days_before,
    day_range,
    days_between,
    posting_day,
)
from tieout.functions.money import TOTAL_TYPE, zero_if_null, signed_amount, sum_or_zero
from tieout.functions.windows import day_ordered_window, effective_end_date, so_far
from tieout.operators.accounts import account_numbers, attach_number
from tieout.operators.bank import (
    MANUAL_FEED,
    STATEMENT_FEED,
    is_balance_line,
    is_movement_line,
)
from tieout.operators.skew import join_summary, task_rows
from tieout.rules import Rules
from tieout.sources.workspace import materialize


def balance_readings(
    lines: DataFrame, manual_balances: DataFrame, rules: Rules
) -> DataFrame:
    """Union the complete balance records of both feeds, keeping timestamps. No date filter or fee rule applies."""

    def normalize_feed(df: DataFrame, balance_col: str, feed: str) -> DataFrame:
        return df.dropna(subset=["account_id", "posted_at", balance_col]).select(
            "account_id",
            "posted_at",
            "loaded_at",
            col(balance_col).alias("bank_balance"),
            lit(feed).alias("feed"),
        )

    statement_balances = normalize_feed(
        lines.filter(is_balance_line(rules)), "amount", STATEMENT_FEED
    )
    return statement_balances.unionByName(
        normalize_feed(manual_balances, "balance", MANUAL_FEED)
    )


def _highest_priority_reading() -> Column:
    """Return an aggregate that selects the highest-priority reading. Struct fields are in order of precedence."""
    priority = struct(
        posting_day().alias("posted_on"),
        (col("feed") == STATEMENT_FEED).alias("from_statement"),
        "posted_at",
        "loaded_at",
        "bank_balance",
        "feed",
    )
    return F.max(priority).alias("reading")


def latest_bank_balance(readings: DataFrame) -> DataFrame:
    """Return the latest reading per account ID. Within a day, the statement feed overrides the manual feed."""
    latest = readings.groupBy("account_id").agg(_highest_priority_reading())
    return latest.select(
        "account_id", "reading.posted_at", "reading.bank_balance", "reading.feed"
    )


def forward_fill_balances(readings: DataFrame, rules: Rules) -> DataFrame:
    """Return :func:`latest_bank_balance` as of each day in the period, with the reading's age in days."""
    effective_date = greatest(posting_day(), lit(rules.cutoff))
    intervals = (
        readings.filter(posting_day() <= rules.as_of)
        .groupBy("account_id", effective_date.alias("day"))
        .agg(_highest_priority_reading())
        .select(
            "account_id",
            "day",
            "reading.bank_balance",
            "reading.feed",
            "reading.posted_on",
        )
        .withColumn("last_day", effective_end_date("account_id", rules.as_of))
    )
    daily = intervals.withColumn("day", explode(day_range(col("day"), col("last_day"))))
    return daily.select(
        "account_id",
        "day",
        "bank_balance",
        "feed",
        days_between("posted_on", "day").alias("age_days"),
    )


def feed_conflicts(
    bank_balances: DataFrame, accounts: DataFrame, rules: Rules
) -> DataFrame:
    """Find days when an account number's bank balances differ by more than the width of the tolerance range."""
    from_statement = col("feed") == STATEMENT_FEED
    conflict_type = (
        when(bool_or(from_statement) & bool_or(~from_statement), "between_feeds")
        .when(F.min("account_id") != F.max("account_id"), "between_ids")
        .otherwise("within_feed")
    )
    return (
        attach_number(bank_balances, accounts)
        .groupBy("account_number", "day")
        .agg(
            F.min("bank_balance").alias("lowest"),
            F.max("bank_balance").alias("highest"),
            count_distinct("bank_balance").alias("distinct_balances"),
            conflict_type.alias("conflict"),
        )
        .filter(col("highest") - col("lowest") > rules.match_high - rules.match_low)
    )


def stale_statement_feeds(
    lines: DataFrame,
    entries: DataFrame,
    accounts: DataFrame,
    rules: Rules,
    max_age_days: int = 3,
) -> DataFrame:
    """Find account numbers with a stale or missing statement feed, and their ledger activity since it stopped.

    Reconciliation lag cannot detect these because it is measured up to the last statement, not up to today.
    """
    day = posting_day()
    last_statement = col("last_statement_date")
    numbered_accounts = account_numbers(accounts).filter("account_number IS NOT NULL")
    latest_by_id = (
        lines.filter(day <= rules.as_of)
        .groupBy("account_id")
        .agg(F.max("posted_at").alias("posted_at"))
    )
    stale_feeds = (
        numbered_accounts.join(latest_by_id, "account_id", "left")
        .groupBy("account_number")
        .agg(F.max(day).alias("last_statement_date"))
        .withColumn("silent_days", days_between(last_statement, lit(rules.as_of)))
        .filter(last_statement.isNull() | (col("silent_days") > max_age_days))
    )
    stale_ids = materialize(
        join_summary(numbered_accounts, stale_feeds, ["account_number"])
    )
    stale_count, min_date = stale_ids.agg(
        count("*"), coalesce(F.min(last_statement), lit(rules.as_of))
    ).first()
    if stale_count <= task_rows(entries):
        entries = entries.join(broadcast(stale_ids), "account_id", "left_semi")
    # Days up to the earliest last-statement date can share one group, which aggregates away most ledger rows.
    activity_since_statement = (
        entries.filter(day <= rules.as_of)
        .groupBy("account_id", greatest(day, lit(min_date)).alias("day"))
        .agg(count("*").alias("entries"), F.sum(signed_amount(rules)).alias("net"))
        .join(stale_ids, "account_id")
        .filter(last_statement.isNull() | (col("day") > last_statement))
    )
    return (
        activity_since_statement.unionByName(stale_ids, allowMissingColumns=True)
        .groupBy(*stale_feeds.columns)
        .agg(
            zero_if_null(F.sum("entries")).alias("entries_since"),
            sum_or_zero("net").alias("net_since"),
        )
    )


def statement_gaps(lines: DataFrame, rules: Rules) -> DataFrame:
    """Find ranges of missing business days between consecutive balance lines of each account ID."""
    balances = lines.dropna(subset=["account_id", "posted_at"]).filter(
        is_balance_line(rules)
    )
    balance_days = balances.select("account_id", posting_day().alias("day")).distinct()
    day, gap_start = col("day"), col("gap_start")
    return (
        balance_days.withColumn(
            "gap_start", date_add(lag(day).over(day_ordered_window("account_id")), 1)
        )
        .select(
            "account_id",
            business_day_on_or_after(gap_start).alias("first_missing"),
            business_day_on_or_before(date_sub(day, 1)).alias("last_missing"),
            (business_days_before(day) - business_days_before(gap_start)).alias(
                "missing_days"
            ),
        )
        .filter("missing_days > 0")
    )


def statement_continuity(lines: DataFrame, rules: Rules) -> DataFrame:
    """Find days whose closing balance differs from the previous closing balance plus the movements in between."""
    valid_lines = lines.dropna(subset=["account_id", "posted_at", "amount"])
    movements = valid_lines.filter(is_movement_line(rules)).select(
        "account_id", "posted_at", "line_type", "amount"
    )
    balances = valid_lines.filter(is_balance_line(rules)).select(
        "account_id", "posted_at", struct("posted_at", "amount").alias("balance")
    )
    daily_totals = (
        movements.distinct()
        .unionByName(balances, allowMissingColumns=True)
        .groupBy("account_id", posting_day().alias("day"))
        .agg(
            F.max("balance")["amount"].alias("closing_balance"),
            F.sum("amount").alias("moved"),
        )
    )
    window = day_ordered_window("account_id")
    closing = col("closing_balance")
    net_movement = col("moved")
    expected_balance = (lag(closing - net_movement).over(window) + net_movement).cast(
        TOTAL_TYPE
    )
    return (
        daily_totals.withColumn(
            "moved",
            zero_if_null(F.sum(net_movement).over(so_far(["account_id"], "day"))),
        )
        .filter(closing.isNotNull())
        .select(
            "account_id",
            "day",
            lag("day").over(window).alias("previous_day"),
            closing,
            expected_balance.alias("expected_balance"),
        )
        .withColumn("discrepancy", closing - col("expected_balance"))
        .filter("discrepancy != 0")
    )
