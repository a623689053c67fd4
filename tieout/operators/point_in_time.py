"""Point-in-time backfill of the overdue indicator, using only the rows available on each past day.

Running the job once per day would scan the tables once per day. Instead, each fact is tagged with its
arrival date, and all reference dates are evaluated together. An account is up to date if and only if
it has a match no more than the grace days before its last statement. Each match qualifies for a contiguous
range of reference dates, which is stored as a bitset rather than exploded into one row per date.
"""

import json
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    from_json,
    get,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from tieout.functions.dates import day_range, posting_day
from tieout.functions.day_sets import (
    has_any_day,
    collect_days,
    contains_day,
    days_except,
    day_set_from_range,
    union_days,
)
from tieout.functions.money import is_within_tolerance, zero_if_null, signed_amount
from tieout.functions.windows import effective_end_date, so_far
from tieout.operators.accounts import (
    join_account_number,
    attach_number,
    filter_reportable,
)
from tieout.operators.bank import in_period, manual_bank_balances, split_by_fee_rule
from tieout.operators.comparison import difference
from tieout.operators.indicator import append_null_row, with_overdue_ratio
from tieout.rules import Rules
from tieout.sources.books import Books
from tieout.sources.schemas import ARRIVAL_COLUMNS, TableSchema
from tieout.sources.workspace import materialize, materialize_all


def filter_books_as_of(books: Books, as_of: date) -> Books:
    """Filter the books to rows that arrived by the end of ``as_of``. Rows with no arrival time are always kept."""

    def load_table(schema: TableSchema) -> DataFrame:
        df = books.table(schema)
        arrival_col = ARRIVAL_COLUMNS.get(schema.name)
        return (
            df.filter(isnull(arrival_col) | (col(arrival_col).cast("date") <= as_of))
            if arrival_col
            else df
        )

    return Books(load_table)


def indicator_by_day(books: Books, rules: Rules) -> DataFrame:
    """Compute the overdue indicator for each ``reference_date`` in the period."""
    reference_date = col("reference_date")
    overdue = _was_overdue(reference_date, rules)
    return with_overdue_ratio(
        append_null_row(_build_status_history(books, rules))
        .withColumn(
            "reference_date", explode(day_range(lit(rules.cutoff), lit(rules.as_of)))
        )
        .groupBy(reference_date)
        .agg(
            count_if(overdue).alias("overdue_accounts"),
            count(overdue).alias("total_accounts"),
        )
    )


def overdue_changes(books: Books, rules: Rules) -> DataFrame:
    """Return the account status transitions that explain the daily changes in :func:`indicator_by_day`.

    ``change`` is ``fell_behind``, ``caught_up``, or ``entered_overdue`` on an account's first reported day.
    """
    reference_date = col("reference_date")
    overdue = _was_overdue(reference_date, rules)
    prev_overdue = _was_overdue(date_sub(reference_date, 1), rules)
    change = (
        when(overdue & prev_overdue.isNull(), "entered_overdue")
        .when(overdue & ~prev_overdue, "fell_behind")
        .when(prev_overdue & ~overdue, "caught_up")
    )
    return (
        _build_status_history(books, rules)
        .withColumn(
            "reference_date", explode(day_range(col("reported_from"), lit(rules.as_of)))
        )
        .select(reference_date, "account_number", change.alias("change"))
        .filter("change IS NOT NULL")
    )


def _was_overdue(day: Column, rules: Rules) -> Column:
    """Return whether an account in :func:`_build_status_history` was overdue on ``day``; null if not yet reported."""
    return when(col("reported_from") <= day, ~contains_day("up_to_date", day, rules))


def _build_status_history(books: Books, rules: Rules) -> DataFrame:
    """Return each account number's ``reported_from`` date and the bitset of days it was ``up_to_date``."""
    intervals_df, bank_df = materialize_all(
        _build_validity_intervals(books, rules), _bank_versions(books, rules)
    )
    lookback_start = greatest(
        date_sub("last_statement", rules.grace_days), lit(rules.cutoff)
    )
    dated_df = intervals_df.filter("last_statement IS NOT NULL").withColumn(
        "oldest_useful", lookback_start
    )
    if rules.ledger_mode == "historical":
        matches_df = _join_overlapping_versions(
            dated_df, _historical_matches(books, bank_df, rules), rules
        )
    else:
        matches_df = _current_matches(
            dated_df, bank_df, _calendar_starts(intervals_df, rules), rules
        )
    history_df = (
        matches_df.select("account_number", "runs")
        .unionByName(intervals_df.filter("has_statement"), allowMissingColumns=True)
        .groupBy("account_number")
        .agg(
            F.min("first_run").alias("reported_from"),
            union_days("runs", rules).alias("up_to_date"),
        )
    )
    return filter_reportable(history_df, books.accounts, rules)


def _first_visible_date(arrival_col: str, rules: Rules) -> Column:
    """Return the first reference date on which a row is visible, or the cutoff if it has no arrival time."""
    return greatest(col(arrival_col).cast("date"), lit(rules.cutoff))


def _explode_runs() -> Column:
    return explode(sequence("first_run", "last_run"))


def _build_validity_intervals(books: Books, rules: Rules) -> DataFrame:
    """Build each account number's ledger and statement states, valid from ``first_run`` through ``last_run``."""
    # An account ID's undated entries only count once its first dated entry has arrived.
    first_dated = F.min(when(isnotnull("last_movement"), col("day"))).over(
        Window.partitionBy("account_id")
    )
    ledger_df = (
        books.ledger_entries.groupBy(
            "account_id", _first_visible_date("recorded_at", rules).alias("day")
        )
        .agg(
            F.sum(signed_amount(rules)).alias("balance"),
            F.max(posting_day()).alias("last_movement"),
        )
        .withColumn("first_dated", first_dated)
        .filter("first_dated IS NOT NULL")
        .withColumn("day", greatest("day", "first_dated"))
    )
    statements_df = books.statement_lines.groupBy(
        "account_id", _first_visible_date("loaded_at", rules).alias("day")
    ).agg(
        F.max(posting_day()).alias("last_statement"), lit(True).alias("has_statement")
    )
    updates_df = ledger_df.unionByName(statements_df, allowMissingColumns=True).filter(
        col("day") <= rules.as_of
    )

    agg_funcs = {
        "balance": F.sum,
        "last_movement": F.max,
        "last_statement": F.max,
        "has_statement": F.max,
    }
    cumulative_window = so_far(["account_number"], "day")
    return (
        join_account_number(updates_df, books.accounts)
        .groupBy("account_number", "day")
        .agg(*[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()])
        .select(
            "account_number",
            col("day").alias("first_run"),
            effective_end_date("account_number", rules.as_of).alias("last_run"),
            *[
                agg_func(name).over(cumulative_window).alias(name)
                for name, agg_func in agg_funcs.items()
            ],
        )
    )


def _bank_versions(books: Books, rules: Rules) -> DataFrame:
    """Return the period's bank balance versions, valid from ``known_from`` to ``known_until`` (exclusive, if set)."""
    known_from = _first_visible_date("loaded_at", rules).alias("known_from")
    regular_df, fee_rule_df = split_by_fee_rule(
        books.statement_lines, rules, known_from
    )

    is_zero_line = col("is_balance")
    arrival_date = col("known_from")
    account_day_window = Window.partitionBy("account_id", "day")
    first_zero_date = F.min(when(is_zero_line, arrival_date)).over(account_day_window)
    first_fee_date = F.min(when(~is_zero_line, arrival_date)).over(account_day_window)
    # A zero balance is valid until its day's first fee arrives; a fee is valid once both it and a zero have arrived.
    resolved_df = (
        fee_rule_df.groupBy("account_id", "day", "is_balance", "bank_balance")
        .agg(F.min(arrival_date).alias("known_from"))
        .withColumns(
            {
                "known_from": when(
                    first_zero_date < arrival_date, arrival_date
                ).otherwise(first_zero_date),
                "known_until": when(is_zero_line, first_fee_date),
            }
        )
    )
    versions_df = (
        regular_df.filter("is_balance")
        .unionByName(resolved_df, allowMissingColumns=True)
        .unionByName(
            manual_bank_balances(books.manual_balances, rules, known_from),
            allowMissingColumns=True,
        )
        .filter(in_period(col("day"), rules) & (arrival_date <= rules.as_of))
    )
    return (
        attach_number(versions_df, books.accounts)
        .groupBy("account_number", "day", "bank_balance", "known_until")
        .agg(F.min(arrival_date).alias("known_from"))
    )


def _join_overlapping_versions(
    intervals_df: DataFrame, versions_df: DataFrame, rules: Rules
) -> DataFrame:
    """Range join intervals to the versions in their lookback window. ``runs`` holds the dates both are valid."""

    def week_bucket(date_col: str) -> Column:
        return floor(unix_date(date_col) / 7)

    weeks = when(
        col("oldest_useful") <= col("last_run"),
        sequence(week_bucket("oldest_useful"), week_bucket("last_run")),
    )
    start = greatest("first_run", "day", "known_from")
    end = least("last_run", date_sub("known_until", 1))
    # Explode only the weeks that have versions, so a stale feed generates no extra rows.
    populated_weeks_df = versions_df.groupBy("account_number").agg(
        collect_set(week_bucket("day")).alias("filled")
    )
    return (
        intervals_df.join(populated_weeks_df, "account_number")
        .withColumn("week", explode(array_intersect(weeks, "filled")))
        .join(
            versions_df.withColumn("week", week_bucket("day")),
            ["account_number", "week"],
        )
        .filter((col("day") >= col("oldest_useful")) & (start <= end))
        .withColumn("runs", day_set_from_range(start, end, rules))
    )


def _days_since_cutoff(date_col: str, rules: Rules) -> Column:
    return datediff(date_col, lit(rules.cutoff))


def _calendar_starts(intervals_df: DataFrame, rules: Rules) -> list[int]:
    """Return the start of each reference date's shared calendar, as an offset in days from the cutoff."""
    grouped_by_run = intervals_df.withColumn("run", _explode_runs()).groupBy(
        _days_since_cutoff("run", rules)
    )
    start_offsets = dict(
        grouped_by_run.agg(F.min(_days_since_cutoff("last_movement", rules))).collect()
    )
    return [
        start_offsets.get(run_offset) or 0 for run_offset in range(rules.period_days)
    ]


def _current_matches(
    intervals_df: DataFrame, bank_df: DataFrame, start_offsets: list[int], rules: Rules
) -> DataFrame:
    """Return bitsets of the ``runs`` on which an account has a recent match with the balance known on that date."""
    intervals_df = intervals_df.withColumn(
        "ledger_balance", when(isnotnull("last_movement"), zero_if_null("balance"))
    )

    # For each day, flag the runs whose calendar starts later. On those runs, the day has no ledger balance to compare.
    before_start_mask = np.pad(
        np.arange(len(start_offsets))[:, None] < start_offsets,
        ((0, 0), (0, -len(start_offsets) % 64)),
    )
    bitsets_json = json.dumps(
        np.packbits(before_start_mask, axis=1, bitorder="little").view("<i8").tolist()
    )
    bank_only_runs = get(
        from_json(lit(bitsets_json), "array<array<bigint>>"),
        _days_since_cutoff("day", rules),
    )
    ledger_runs = days_except("runs", "alone", rules)
    matches_ledger = is_within_tolerance(difference(), rules)
    matches_zero = is_within_tolerance(zero_if_null("bank_balance"), rules)
    runs = when(~matches_zero, ledger_runs).when(
        ~matches_ledger, days_except("runs", ledger_runs, rules)
    )
    reported_df = (
        _join_overlapping_versions(intervals_df, bank_df, rules)
        .filter(matches_ledger | matches_zero)
        .withColumn("alone", bank_only_runs)
    )

    unreported_df = _unreported_matches(
        intervals_df.filter(is_within_tolerance(-col("ledger_balance"), rules)),
        bank_df,
        start_offsets,
        rules,
    )
    return reported_df.select(
        "account_number", runs.otherwise(col("runs")).alias("runs")
    ).union(unreported_df)


def _unreported_matches(
    near_zero_df: DataFrame, bank_df: DataFrame, start_offsets: list[int], rules: Rules
) -> DataFrame:
    """For intervals with a near-zero balance, return the ``runs`` on which a recent day had no bank balance yet."""
    calendar_start = date_add(
        lit(rules.cutoff), get(lit(start_offsets), _days_since_cutoff("run", rules))
    )
    candidates_df = near_zero_df.withColumn("run", _explode_runs()).withColumn(
        "since", greatest("oldest_useful", calendar_start)
    )
    arrivals_df = bank_df.join(
        near_zero_df, "account_number", "left_semi"
    ).withColumnRenamed("known_from", "run")
    return (
        candidates_df.unionByName(arrivals_df, allowMissingColumns=True)
        .groupBy("account_number", "run")
        .agg(F.max("since").alias("since"), collect_days("day", rules).alias("arrived"))
        .withColumn(
            "reported", union_days("arrived", rules, so_far(["account_number"], "run"))
        )
        .filter(
            isnotnull("since")
            & has_any_day(
                days_except(
                    day_set_from_range("since", "run", rules), "reported", rules
                )
            )
        )
        .select("account_number", day_set_from_range("run", "run", rules).alias("runs"))
    )


def _historical_matches(books: Books, bank_df: DataFrame, rules: Rules) -> DataFrame:
    """Return each account's matching days, valid from ``known_from`` to ``known_until`` (exclusive, if set)."""
    posted_date = greatest(posting_day(), lit(rules.cutoff)).alias("posted")
    grouped_entries = books.ledger_entries.groupBy(
        "account_id",
        posted_date,
        _first_visible_date("recorded_at", rules).alias("known"),
    )
    arrivals_df = attach_number(
        grouped_entries.agg(zero_if_null(F.sum(signed_amount(rules))).alias("net")),
        books.accounts,
    )
    arrivals_df = materialize(
        arrivals_df.filter(greatest("posted", "known") <= rules.as_of)
    )

    # A day's initial balance covers all entries posted and recorded by then. Only late-arriving entries revise it.
    initial_df = (
        arrivals_df.groupBy("account_number", greatest("posted", "known").alias("day"))
        .agg(F.sum("net").alias("net"))
        .withColumn("net", F.sum("net").over(so_far(["account_number"], "day")))
        .withColumn("through", effective_end_date("account_number", rules.as_of))
        .select(
            "account_number", explode(sequence("day", "through")).alias("day"), "net"
        )
        .withColumn("known", col("day"))
    )
    revisions_df = arrivals_df.withColumn(
        "day", explode(day_range(col("posted"), date_sub("known", 1)))
    )
    # A day with a bank balance also gets a placeholder version, whose ledger balance is null until one is available.
    placeholders_df = bank_df.groupBy("account_number", "day").agg(
        F.min("known_from").alias("reported_from")
    )
    account_day_window = Window.partitionBy("account_number", "day")
    ledger_df = materialize(
        initial_df.unionByName(revisions_df.select(*initial_df.columns))
        .unionByName(
            placeholders_df.withColumn("known", col("day")), allowMissingColumns=True
        )
        .groupBy("account_number", "day", "known")
        .agg(F.sum("net").alias("net"), F.min("reported_from").alias("reported_from"))
        .withColumn(
            "ledger_balance", F.sum("net").over(account_day_window.orderBy("known"))
        )
        .withColumn("revised", lead("known").over(account_day_window.orderBy("known")))
        .withColumn("reported_from", F.min("reported_from").over(account_day_window))
    )
    matched_df = ledger_df.join(bank_df, ["account_number", "day"]).filter(
        is_within_tolerance(difference(), rules)
    )
    near_zero_df = ledger_df.filter(is_within_tolerance(-col("ledger_balance"), rules))
    return (
        matched_df.selectExpr(
            "account_number",
            "day",
            "greatest(known, known_from)",
            "least(revised, known_until)",
        )
        .union(
            near_zero_df.selectExpr(
                "account_number", "day", "known", "least(revised, reported_from)"
            )
        )
        .toDF("account_number", "day", "known_from", "known_until")
    )
