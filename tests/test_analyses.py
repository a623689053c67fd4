"""Tests for the report's supporting analyses, using small inputs with manually calculated expected results."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

from tests.support.compare import to_multiset
from tests.support.rows import (
    RULES,
    at,
    run_log_entry,
    balance,
    create_books,
    ledger_entry,
    jan,
    manual,
    bank_transaction,
)
from tieout.operators import (
    audit,
    differences,
    feeds,
    matching,
    monthly,
    run_log,
    transfers,
    treasury,
)
from tieout.operators.skew import TASK_ROWS_SETTING

ACCOUNTS = [
    (1, "A", "Main"),
    (2, "B", "Payroll"),
    (3, "B ", "APL Payroll"),
    (4, None, "Cash"),
    (5, None, "Till"),
]


def test_misposted_entry_produces_break_with_cause_and_offsetting_difference(spark):
    # A receipt of 40 for account A is posted to B on the 6th and reclassified to A on the 8th.
    books = create_books(
        spark,
        accounts=ACCOUNTS,
        ledger_entries=[
            ledger_entry(2, 6, 1, 40),
            ledger_entry(2, 8, 1, -40),
            ledger_entry(1, 8, 1, 40),
        ],
        statement_lines=[
            *[
                balance(1, 5, 0),
                bank_transaction(1, 6, 40),
                balance(1, 6, 40),
                balance(1, 7, 40),
                balance(1, 9, 40),
            ],
            *[balance(2, 5, 0), balance(2, 6, 0)],
        ],
    )
    daily_df = differences.daily_differences(books, RULES)
    assert to_multiset(differences.break_episodes(daily_df)) == to_multiset(
        [("A", jan(6), jan(7), 2, 40, jan(9)), ("B", jan(6), jan(6), 1, 40, None)]
    )
    jumps_df = differences.difference_jumps(daily_df, RULES)
    assert to_multiset(differences.offsetting_differences(jumps_df)) == to_multiset(
        [(jan(6), 40, "A", "B")]
    )
    assert to_multiset(
        differences.difference_causes(
            jumps_df, *matching.get_ledger_and_bank_items(books, RULES)
        )
    ) == to_multiset(
        [
            ("A", jan(6), jan(5), 40, "bank_line"),
            ("A", jan(9), jan(7), -40, "ledger_entry"),
            ("B", jan(6), jan(5), -40, "ledger_entry"),
        ]
    )


def test_daily_differences_prefer_matched_over_closest_balance_and_higher_on_ties(
    spark,
):
    lines = [
        balance(1, 5, "-0.01"),
        balance(1, 5, 2),
        balance(1, 6, -7),
        balance(1, 6, 7),
        balance(1, 6, None),
    ]
    daily_df = differences.daily_differences(
        create_books(spark, accounts=ACCOUNTS, statement_lines=lines), RULES
    )
    assert to_multiset(
        daily_df.select("day", "bank_balance", "matched")
    ) == to_multiset([(jan(5), 2, True), (jan(6), 7, False)])


def test_bridge_reconciles_ledger_to_bank_using_latest_open_items(spark):
    books = create_books(
        spark,
        accounts=ACCOUNTS,
        ledger_entries=[
            ledger_entry(1, None, 1, 100),
            ledger_entry(1, 2, -1, 30),
            ledger_entry(1, 7, -1, 30),
        ],
        statement_lines=[
            bank_transaction(1, 8, -30),
            bank_transaction(1, 8, -4),
            balance(1, 8, "66.50"),
        ],
    )
    open_items_df = matching.open_items(
        matching.count_items(*matching.get_ledger_and_bank_items(books, RULES)), RULES
    )
    assert to_multiset(open_items_df) == to_multiset(
        [("A", jan(7), -30, "ledger", 1, 3), ("A", jan(8), -4, "bank", 1, 2)]
    )
    bridge_df = differences.reconciliation_bridge(
        differences.daily_differences(books, RULES), open_items_df
    )
    assert to_multiset(bridge_df) == to_multiset(
        [("A", jan(8), 40, -4, -30, Decimal("0.50"), Decimal("66.50"))]
    )


def test_gaps_exclude_weekends_and_missing_transaction_breaks_continuity(spark):
    # The 2nd is a Friday. The transaction on the 5th is loaded twice, and a transaction of -5 is missing.
    lines = [
        balance(1, 2, 10),
        bank_transaction(1, 5, 7, 5),
        bank_transaction(1, 5, 7, 6),
        balance(1, 5, 17),
        balance(1, 13, 12),
    ]
    statement_df = create_books(spark, statement_lines=lines).statement_lines
    assert to_multiset(feeds.statement_gaps(statement_df, RULES)) == to_multiset(
        [(1, jan(6), jan(12), 5)]
    )
    assert to_multiset(feeds.statement_continuity(statement_df, RULES)) == to_multiset(
        [(1, jan(13), jan(5), 12, 17, -5)]
    )


def test_statement_overrides_manual_balance_on_same_day_only(spark):
    manual_balances = [
        manual(1, datetime(2026, 1, 7, 18), 11),
        manual(1, 9, 12),
        manual(1, 11, 13),
    ]
    books = create_books(
        spark, statement_lines=[balance(1, 7, 10)], manual_balances=manual_balances
    )
    readings_df = feeds.balance_readings(
        books.statement_lines, books.manual_balances, RULES
    )
    assert [
        row[2:]
        for row in feeds.forward_fill_balances(readings_df, RULES)
        .orderBy("day")
        .collect()
    ] == [
        (10, "statement", 0),
        (10, "statement", 1),
        (12, "manual", 0),
        (12, "manual", 1),
    ]


def test_balances_roll_forward_through_inactive_months_and_backdated_entries_are_reported(
    spark,
):
    recorded = datetime(2026, 1, 3)
    books = create_books(
        spark,
        accounts=ACCOUNTS,
        ledger_entries=[
            ledger_entry(1, None, 1, 30),
            ledger_entry(1, datetime(2025, 11, 21), -1, 120, recorded),
        ],
    )
    november = date(2025, 11, 1)
    december = date(2025, 12, 1)
    assert to_multiset(
        monthly.ledger_rollforward(books.ledger_entries, RULES)
    ) == to_multiset(
        [
            (1, november, 30, 0, 120, -90),
            (1, december, -90, 0, 0, -90),
            (1, jan(1), -90, 0, 0, -90),
        ]
    )
    assert to_multiset(
        monthly.backdated_restatements(books.ledger_entries, RULES)
    ) == to_multiset(
        [(1, november, 1, -120, recorded), (1, december, 1, -120, recorded)]
    )
    assert to_multiset(
        treasury.average_daily_balance(books.ledger_entries, books.accounts, RULES)
    ) == to_multiset([("A", november, -10.0, -90, 10), ("A", december, -90.0, -90, 31)])


def test_cash_position_opening_balance_includes_all_prior_entries(spark):
    entries = [
        ledger_entry(1, 2, 1, 50),
        ledger_entry(3, 10, None, 8),
        ledger_entry(9, 10, 1, 1),
    ]
    books = create_books(spark, accounts=ACCOUNTS, ledger_entries=entries)
    position_df = treasury.cash_position(
        books.ledger_entries, books.accounts, replace(RULES, active_since=jan(10))
    )
    assert to_multiset(position_df.drop("day")) == to_multiset(
        [("operating", 0, 0, 50), ("investment", 0, 8, -8), ("all", 0, 8, 42)]
    )


def test_reversal_matches_latest_duplicate_posting(spark):
    first = ledger_entry(1, 2, -1, 25)
    second = ledger_entry(1, 2, None, 25)
    later = ledger_entry(1, 9, -1, 25)
    reversal = ledger_entry(1, 6, 0, -25)
    unmatched = ledger_entry(1, 6, 1, -25)
    entries_df = create_books(
        spark, ledger_entries=[first, second, later, reversal, unmatched]
    ).ledger_entries
    assert to_multiset(audit.double_posted_entries(entries_df, RULES)) == to_multiset(
        [(second[0], first[0], 1, at(2), 25)]
    )
    assert to_multiset(audit.reversal_pairs(entries_df, RULES)) == to_multiset(
        [(reversal[0], 1, -25, second[0], 4), (unmatched[0], 1, -25, None, None)]
    )


def test_outliers_must_exceed_thirty_median_absolute_deviations(spark):
    # Using lower medians, these 20 amounts have a median of 10 and a median absolute deviation of 5.
    amounts = [*range(1, 19), 160, "160.01"]
    entries_df = create_books(
        spark, ledger_entries=[ledger_entry(1, None, 1, amount) for amount in amounts]
    ).ledger_entries
    assert to_multiset(
        audit.unusual_entries(entries_df, RULES).drop("entry_id")
    ) == to_multiset([(1, "credit", Decimal("160.01"), 10, 5)])


def test_accounts_are_linked_only_by_unambiguous_transfers_and_non_null_numbers(spark):
    unambiguous = [ledger_entry(1, 2, -1, 9), ledger_entry(3, 2, 1, 9)]
    ambiguous = [
        ledger_entry(4, 3, -1, 9),
        ledger_entry(5, 3, 1, 9),
        ledger_entry(1, 3, 1, 9),
    ]
    books = create_books(
        spark, accounts=ACCOUNTS, ledger_entries=unambiguous + ambiguous
    )
    legs_df = transfers.transfer_legs(books.ledger_entries, books.accounts, RULES)
    assert to_multiset(
        transfers.linked_account_groups(legs_df, books.accounts)
    ) == to_multiset([(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)])


def test_run_log_deduplicates_rows_and_masks_numbers(spark):
    # The error messages are synthetic.
    timeout = run_log_entry("sync", 7, False, "Timeout after 30  s\nin step 2")
    rows = [
        run_log_entry("sync", 6, True),
        timeout,
        timeout,
        run_log_entry("close", 10, False, " Timeout after 5 s"),
    ]
    log_df = create_books(spark, run_log=rows).run_log
    health_df = run_log.run_log_health(log_df, today=jan(10))
    assert to_multiset(health_df) == to_multiset(
        [("sync", 2, 1, 0.5, at(6), 3), ("close", 1, 1, 1, None, 0)]
    )
    assert to_multiset(run_log.run_error_signatures(log_df)) == to_multiset(
        [("Timeout after # s", 2, 2, at(7), at(10))]
    )


def test_median_partition_count_scales_with_entry_count(spark, settings):
    settings({TASK_ROWS_SETTING: 200})
    rows = [
        ledger_entry(account_id, 2, 1, amount)
        for account_id in range(200)
        for amount in (*range(1, 20), 9000)
    ]
    outliers_df = audit.unusual_entries(
        create_books(spark, ledger_entries=rows).ledger_entries, RULES
    )
    partition_ids = [
        row[0] for row in outliers_df.selectExpr("spark_partition_id()").collect()
    ]
    assert len(partition_ids) == 200 and len(set(partition_ids)) >= 18
