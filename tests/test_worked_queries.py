"""Test the built-in queries on small datasets against hand-calculated results, independent of their SQL."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import worked_example
from tests.support.compare import to_multiset
from tests.support.rows import (
    RULES,
    at,
    balance,
    ledger_entry,
    fee,
    jan,
    line,
    manual,
    bank_transaction,
    write_tables,
)
from tieout.queries import (
    audit,
    bank,
    differences,
    jobs,
    ledger,
    matching,
    monthly,
    report,
)

ACCOUNTS = [
    (1, "A", "Main"),
    (2, "B", "Payroll"),
    (3, "B ", "APL Payroll"),
    (4, None, "Cash"),
    (5, None, "Till"),
]


@pytest.fixture
def tables(tmp_path):
    return lambda **rows: write_tables(tmp_path, **{"accounts": ACCOUNTS} | rows)


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **worked_example.TABLES)


def test_account_numbers_collide_only_when_differing_by_hyphens(spark, tables):
    numbers = [
        "12-3",
        "123",
        "123 ",
        "1-23",
        "0123",
        "77",
        "77 ",
        "9x",
        "9-X",
        None,
        None,
    ]
    result_df = ledger.account_number_collisions(
        spark, tables(accounts=[(*row, "") for row in enumerate(numbers)])
    )
    assert result_df.collect() == [("123", ["1-23", "12-3", "123"], 4)]


def test_conflicts_are_classified_by_feed_and_account_id(spark, tables):
    data_dir = tables(
        statement_lines=[
            *[balance(1, 2, 10), balance(1, 2, 12)],
            *[
                balance(1, 3, 10),
                balance(1, 3, 10),
                balance(1, 3, "12.01"),
                balance(1, 3, None),
            ],
            *[balance(2, 3, 5), balance(3, 3, 50)],
            *[balance(2, 4, 5), balance(3, 4, 6), balance(4, 4, 1), balance(5, 4, 99)],
        ],
        manual_balances=[manual(2, 4, 9)],
    )
    assert to_multiset(bank.feed_conflicts(spark, data_dir, RULES)) == to_multiset(
        [
            ("A", jan(3), 10, Decimal("12.01"), 2, "within_feed"),
            ("B", jan(3), 5, 50, 2, "between_ids"),
            ("B", jan(4), 5, 9, 3, "between_feeds"),
        ]
    )


def test_feed_is_stale_after_three_inactive_days_or_if_never_active(spark, tables):
    data_dir = tables(
        accounts=[*ACCOUNTS, (6, "C", None)],
        statement_lines=[
            bank_transaction(1, 7, 1),
            fee(3, 6, -1),
            bank_transaction(2, 11, 1),
            bank_transaction(6, None, 1),
        ],
        ledger_entries=[
            ledger_entry(2, 6, 1, 99),
            ledger_entry(2, 7, 1, 30),
            ledger_entry(3, 10, None, 4),
            ledger_entry(2, 11, 1, 99),
        ],
    )
    assert to_multiset(
        bank.stale_statement_feeds(spark, data_dir, RULES)
    ) == to_multiset([("B", jan(6), 4, 2, 26), ("C", None, None, 0, 0)])


def test_top_differences_break_ties_by_account_number_and_compute_shares_before_limit(
    spark, tables
):
    amounts = {1: -90, **dict.fromkeys(range(2, 13), 10), 13: 2}
    data_dir = tables(
        accounts=[(n, f"{n:02}", "Main") for n in amounts],
        statement_lines=[balance(n, 5, amount) for n, amount in amounts.items()]
        + [balance(13, 6, 0)],
    )
    assert to_multiset(
        differences.top_differences_per_day(spark, data_dir, RULES)
    ) == to_multiset(
        [
            (jan(5), 1, "01", -90, 0.45),
            *[(jan(5), n, f"{n:02}", 10, 0.05) for n in range(2, 11)],
        ]
    )


def test_month_end_uses_latest_period_and_includes_undated_entries(spark, tables):
    data_dir = tables(
        ledger_entries=[
            ledger_entry(1, None, 1, 5),
            ledger_entry(1, datetime(2025, 11, 30, 23), 1, 100),
            ledger_entry(1, 1, 1, 999),
        ],
        monthly_balances=[
            (1, date(2025, 11, 1), Decimal(500)),
            (1, date(2025, 11, 15), Decimal(106)),
            (1, date(2025, 11, 15), Decimal(107)),
            (1, date(2025, 12, 1), Decimal(104)),
            (1, date(2025, 12, 9), None),
            (1, date(2023, 12, 1), Decimal(1)),
            (77, date(2025, 12, 1), Decimal(3)),
        ],
    )
    assert to_multiset(
        monthly.month_end_reconciliation(spark, data_dir, RULES)
    ) == to_multiset(
        [
            (1, date(2025, 11, 1), 107, 105, 2, True),
            (1, date(2025, 12, 1), 104, 105, -1, False),
            (77, date(2025, 12, 1), 3, 0, 3, False),
        ]
    )


def test_aging_buckets_count_each_account_number_and_amount_once(spark, example):
    assert to_multiset(report.overdue_aging(spark, example, RULES)) == to_multiset(
        [
            ("current", 9, 9 / 14, 495),
            ("2-7", 1, 1 / 14, 100),
            ("8-30", 0, 0, 0),
            ("over_30", 0, 0, 0),
            ("never", 4, 4 / 14, 345),
        ]
    )


def test_widening_each_tolerance_reduces_overdue_count(spark, example):
    overdue = {
        row[:3]: row.overdue_accounts
        for row in report.tolerance_sweep(spark, example, RULES).collect()
    }
    expected = {
        (0, 2, 1): 5,
        (-2, 2, 1): 4,
        (0, 2, 3): 4,
        (0, 2, 0): 6,
        (0, 1, 1): 7,
        (0, 100, 1): 3,
    }
    assert len(overdue) == 48 and expected.items() <= overdue.items()


def test_ledger_mode_affects_only_account_with_later_activity(spark, example):
    assert report.ledger_mode_disagreement(spark, example, RULES).collect() == [
        ("1007", None, jan(7), True, False)
    ]


def test_fee_rule_scope_affects_only_control_account(spark, example):
    assert report.pending_fee_rule_impact(spark, example, RULES).collect() == [
        ("1009", None, None, jan(9), 0)
    ]


def test_overdue_changes_use_point_in_time_data(spark, tables):
    data_dir = tables(
        ledger_entries=[
            ledger_entry(1, 1, 1, 10, recorded=1),
            ledger_entry(1, 3, 1, 5, recorded=7),
            ledger_entry(2, 1, 1, 70, recorded=1),
        ],
        statement_lines=[
            balance(1, 2, 10, 2),
            balance(1, 3, 15, 3),
            balance(1, 4, 15, 5),
            balance(2, 3, 99, 4),
        ],
    )
    assert to_multiset(jobs.overdue_changes(spark, data_dir, RULES)) == to_multiset(
        [
            (jan(5), "A", "fell_behind"),
            (jan(7), "A", "caught_up"),
            (jan(4), "B", "entered_overdue"),
        ]
    )


def test_same_day_matching_counts_identical_entries_but_not_redeliveries(spark, tables):
    data_dir = tables(
        ledger_entries=[
            ledger_entry(2, 5, 1, 10),
            ledger_entry(3, 5, 1, 10),
            ledger_entry(2, 5, 1, 10),
            ledger_entry(1, 5, None, 7),
        ]
        + [
            ledger_entry(1, 5, 1, 0),
            ledger_entry(4, 5, 1, 10),
            ledger_entry(1, 11, 1, 10),
        ],
        statement_lines=[
            bank_transaction(2, 5, 10, 5),
            bank_transaction(2, 5, 10, 6),
            line(2, 5, None, 10),
            balance(2, 5, 10),
        ]
        + [fee(1, 5, -7), bank_transaction(1, 6, -7)],
    )
    assert to_multiset(
        matching.match_lines_same_day(spark, data_dir, RULES)
    ) == to_multiset(
        [
            ("B", jan(5), 10, 3, 2, 2),
            ("A", jan(5), -7, 1, 0, 0),
            ("A", jan(6), -7, 0, 1, 0),
        ]
    )


def test_historical_balance_starts_at_first_entry_and_is_forward_filled(spark, tables):
    entries = [
        ledger_entry(2, 7, 1, None),
        ledger_entry(2, 8, 1, 10),
        ledger_entry(3, 10, 0, 4),
        ledger_entry(2, 11, 1, 99),
        ledger_entry(1, 12, 1, 5),
    ]
    assert to_multiset(
        ledger.historical_balance(
            spark, tables(ledger_entries=[*entries, ledger_entry(4, 2, 1, 1)]), RULES
        )
    ) == to_multiset(
        [("B", jan(7), 0), ("B", jan(8), 10), ("B", jan(9), 10), ("B", jan(10), 6)]
    )


def test_transfer_is_same_number_only_if_both_ids_share_non_null_account_number(
    spark, tables
):
    transfers = [(2, 2, 3), (3, 1, 2), (4, 4, 5)]
    entries = [
        row
        for day, source, target in transfers
        for row in (ledger_entry(source, day, -1, 9), ledger_entry(target, day, 1, 9))
    ]
    result_df = audit.internal_transfers(
        spark, tables(ledger_entries=entries), RULES
    ).select("posted_at", "same_number")
    assert to_multiset(result_df) == to_multiset(
        [(at(2), True), (at(3), False), (at(4), False)]
    )


def test_difference_causes_detect_transposed_digits_and_wrong_sign(spark, tables):
    data_dir = tables(
        ledger_entries=[
            ledger_entry(1, 3, 1, 54),
            ledger_entry(1, 4, -1, 20),
            ledger_entry(1, 5, 1, 10),
        ],
        statement_lines=[
            balance(1, 2, 0),
            balance(1, 3, 45),
            balance(1, 4, 65),
            balance(1, 5, 82),
        ],
    )
    assert to_multiset(
        differences.difference_causes(spark, data_dir, RULES).select(
            "day", "jump", "cause"
        )
    ) == to_multiset(
        [
            (jan(3), -9, "digit_slip"),
            (jan(4), 40, "wrong_sign"),
            (jan(5), 7, "unexplained"),
        ]
    )


def test_row_with_multiple_errors_reports_first_failed_check(spark, tables):
    entries = [
        ledger_entry(account_id, None, 0, None) for account_id in (None, 99, 4, 1)
    ]
    entries += [
        ledger_entry(1, 5, 0, None),
        ledger_entry(1, 5, 0, 1),
        ledger_entry(1, 5, None, 1),
        ledger_entry(2, 5, -1, 1),
    ]
    assert to_multiset(
        jobs.source_validation(spark, tables(ledger_entries=entries)).drop("source")
    ) == to_multiset(
        [
            ("no_account", 1, 0),
            ("unknown_account", 1, 1),
            ("no_number", 1, 1),
            ("no_date", 1, 1),
            ("no_amount", 1, 1),
            ("odd_direction", 2, 1),
            ("ok", 1, 1),
        ]
    )
