"""Tests for the reconciliation rules against manually calculated results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.support import worked_example
from tests.support.compare import to_multiset
from tests.support.rows import (
    RULES,
    balance,
    create_books,
    ledger_entry,
    fee,
    jan,
    line,
)
from tieout import Rules
from tieout.operators import bank, ledger
from tieout.operators.accounts import active_accounts
from tieout.operators.comparison import classify_status, compare_balances
from tieout.operators.indicator import overdue_accounts, overdue_indicator
from tieout.operators.monthly import monthly_bank_totals
from tieout.operators.report import account_report, parse_lag_label
from tieout.operators.sensitivity import (
    matches_without_evidence,
    pending_fee_rule_impact,
)

NEVER_RECONCILED_LABEL = "mais que 1 meses."


@pytest.fixture(scope="module")
def example(spark):
    return create_books(spark, **worked_example.TABLES)


def test_account_report_matches_worked_example(example):
    report_df = account_report(example, RULES).select(
        "account_number", "last_reconciled_date", "lag_label"
    )
    assert to_multiset(report_df) == to_multiset(
        [
            ("1001", jan(9), "0"),
            ("1002", jan(9), "0"),
            ("1003", None, NEVER_RECONCILED_LABEL),
            ("1004", None, NEVER_RECONCILED_LABEL),
            ("1005", jan(8), "1"),
            ("1006", jan(7), "2"),
            ("1007", None, NEVER_RECONCILED_LABEL),
            ("1008", jan(9), "0"),
            ("1009", None, NEVER_RECONCILED_LABEL),
            ("1010", jan(9), "0"),
            ("1013", jan(10), "0"),
            ("1014", jan(10), "-3"),
            ("1016", jan(9), "0"),
            ("101-7", jan(9), "0"),
        ]
    )


@pytest.mark.parametrize(
    ("changes", "overdue"),
    [
        ({}, 5),
        ({"ledger_mode": "historical"}, 4),
        ({"match_low": Decimal(-2), "grace_days": 2}, 3),
        ({"fee_accounts": frozenset()}, 6),
    ],
)
def test_overdue_indicator_respects_rule_overrides(example, changes, overdue):
    rules = replace(RULES, **changes)
    assert tuple(overdue_indicator(account_report(example, rules), rules).first()) == (
        overdue,
        14,
        overdue / 14,
    )


def test_status_and_matched_flag_can_disagree(example):
    status_df = classify_status(compare_balances(example, RULES), RULES).filter(
        "account_number IN ('1002', '1004') AND day >= '2026-01-09'"
    )
    assert to_multiset(
        status_df.select(
            "difference", "status", "three_way_status", "matched"
        ).distinct()
    ) == to_multiset(
        [
            (Decimal("2.00"), "Conciliações pendentes", "pending", True),
            (
                Decimal("-0.01"),
                "Corretamente conciliada com o banco",
                "reconciled",
                False,
            ),
            (
                Decimal("-100.00"),
                "Corretamente conciliada com o banco",
                "ledger_above_bank",
                False,
            ),
        ]
    )


def test_extending_fee_rule_reconciles_control_account(example):
    assert to_multiset(pending_fee_rule_impact(example, RULES)) == to_multiset(
        [("1009", None, None, jan(9), 0)]
    )


def test_matches_with_missing_bank_or_ledger_data_are_reported(example):
    assert to_multiset(matches_without_evidence(example, RULES)) == to_multiset(
        [
            ("1013", jan(10), 0, "bank", jan(9)),
            ("1014", jan(10), -3, "bank", None),
            ("1016", jan(9), 0, "ledger", None),
        ]
    )


@pytest.mark.parametrize(
    ("normalize", "numbers"), [(False, ["1010"]), (True, ["1010", "1017"])]
)
def test_hyphenated_account_numbers_require_normalized_join_keys(
    example, normalize, numbers
):
    active_df = active_accounts(example.ledger_entries, example.accounts, RULES)
    totals_df = monthly_bank_totals(
        example.monthly_balances, example.accounts, active_df, RULES, normalize
    )
    assert to_multiset(totals_df) == to_multiset(
        [(number, date(2025, 12, 1), 100) for number in numbers]
    )


@pytest.mark.parametrize(
    ("other_entries", "lag"), [([], None), ([ledger_entry(2, 5, 1, 7)], 0)]
)
def test_any_account_can_extend_shared_calendar(spark, other_entries, lag):
    tables = create_books(
        spark,
        accounts=[(1, "1", "Main"), (2, None, "APL")],
        ledger_entries=[ledger_entry(1, 9, 1, 100), *other_entries],
        statement_lines=[balance(1, 7, 100)],
    )
    assert account_report(tables, RULES).first().lag_days == lag


def test_calendar_is_empty_when_all_latest_entries_are_future_dated(spark):
    tables = create_books(
        spark,
        accounts=[(1, "1", "Main")],
        ledger_entries=[ledger_entry(1, 5, 1, 1), ledger_entry(1, 11, 1, 1)],
    )
    current_balance_df = ledger.current_balance(
        ledger.account_totals(tables.ledger_entries, RULES), tables.accounts
    )
    assert ledger.expand_current_balance(current_balance_df, RULES).isEmpty()


def test_undated_entries_are_included_only_when_account_has_dated_entry(spark):
    tables = create_books(
        spark,
        accounts=[(1, "1", "Main"), (2, "1 ", "Sub")],
        ledger_entries=[
            ledger_entry(1, None, 1, 30),
            ledger_entry(1, 5, None, 10),
            ledger_entry(2, None, 1, 500),
        ],
    )
    current_balance_df = ledger.current_balance(
        ledger.account_totals(tables.ledger_entries, RULES), tables.accounts
    )
    assert to_multiset(current_balance_df) == to_multiset([("1", jan(5), 20)])


def test_each_fee_line_yields_one_row_and_only_negative_fees_replace_zero_balance(
    spark,
):
    lines = [
        balance(178, 5, 0),
        fee(178, 5, -2),
        fee(178, 5, -3),
        fee(178, 5, 4),
        balance(178, 6, 8),
        fee(178, 6, -2),
    ]
    tables = create_books(spark, statement_lines=lines)
    balances_df = bank.bank_balances(
        tables.statement_lines, tables.manual_balances, RULES
    )
    assert to_multiset(
        balances_df.select("day", "bank_balance", "fee_applied")
    ) == to_multiset(
        [(jan(5), -2, True), (jan(5), -3, True), (jan(5), 0, False), (jan(6), 8, False)]
    )


def test_label_matching_ignores_only_case_and_trailing_spaces(spark):
    accepted = ["Saldo disponível", "SALDO DISPONÍVEL", "saldo disponível   "]
    rejected = [
        "Saldo disponivel",
        " Saldo disponível",
        "Saldo disponível\t",
        "Saldo disponível\n",
        "",
        None,
    ]
    lines = [
        line(index, 5, label, 1) for index, label in enumerate(accepted + rejected)
    ]
    balances_df = bank.available_balances(
        create_books(spark, statement_lines=lines).statement_lines, RULES
    )
    assert sorted(row.account_id for row in balances_df.collect()) == [0, 1, 2]


def test_stored_report_lag_labels_are_parsed_leniently(spark):
    stored_df = spark.sql(
        "VALUES ('-3'), ('2'), ('MAIS QUE 0 meses.'), ('2.5'), ('n/a'), (NULL)"
    ).toDF("lag_label")
    parsed_df = parse_lag_label(stored_df, RULES)
    assert [row.lag_days for row in parsed_df.collect()] == [
        -3,
        2,
        None,
        None,
        None,
        None,
    ]
    assert [row.lag_label for row in overdue_accounts(parsed_df, RULES).collect()] == [
        "2",
        "MAIS QUE 0 meses.",
    ]


@pytest.mark.parametrize(
    ("as_of", "months"),
    [(date(2025, 12, 31), 0), (date(2026, 1, 1), 1), (date(2027, 2, 3), 14)],
)
def test_never_reconciled_label_counts_month_boundaries(as_of, months):
    assert Rules(as_of).never_label == f"mais que {months} meses."


@pytest.mark.parametrize(
    "changes",
    [
        {"as_of": date(2025, 1, 1)},
        {"ledger_mode": "latest"},
        {"match_low": Decimal(1)},
        {"grace_days": -1},
    ],
)
def test_invalid_rules_are_rejected(changes):
    with pytest.raises(ValueError):
        replace(RULES, **changes)
