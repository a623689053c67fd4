"""Property-based tests comparing the report and its backfill with a brute-force reference implementation."""

from collections import defaultdict
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import to_multiset
from tests.support.rows import create_books
from tieout import Rules
from tieout.operators.point_in_time import indicator_by_day
from tieout.operators.report import account_report

Tables = dict[str, list[tuple]]

varied_rules = st.builds(
    Rules,
    as_of=st.sampled_from([date(2026, 3, 4), date(2026, 3, 13), date(2026, 4, 8)]),
    cutoff=st.sampled_from([date(2025, 6, 15), date(2025, 12, 1), date(2026, 3, 4)]),
    credit_code=st.sampled_from([1, -1]),
    fee_accounts=st.sampled_from([None, frozenset(), frozenset(range(1, 30))]),
    match_low=st.sampled_from([Decimal(0), Decimal("-0.01"), Decimal(-5)]),
    match_high=st.sampled_from([Decimal(0), Decimal(2), Decimal(9)]),
    grace_days=st.sampled_from([0, 1, 4]),
)


def examples(count: int) -> settings:
    """Return Hypothesis settings that limit examples and disable shrinking, since each example runs Spark jobs."""
    return settings(
        max_examples=count,
        deadline=None,
        derandomize=True,
        phases=[Phase.generate],
        suppress_health_check=HealthCheck,
    )


def period(rules: Rules) -> list[date]:
    return [
        rules.cutoff + timedelta(days=offset) for offset in range(rules.period_days)
    ]


def reference_ledger_balances(
    tables: Tables, account_numbers: dict, rules: Rules
) -> dict[tuple, Decimal]:
    """Return ledger balances keyed by account number and day, omitting days without a balance."""
    ids_with_dated_entries = {row[1] for row in tables["ledger_entries"] if row[2]}
    movements_by_number = defaultdict(list)
    for _, account_id, posted_at, direction, amount, _ in tables["ledger_entries"]:
        if account_id in account_numbers and (
            account_id in ids_with_dated_entries or rules.ledger_mode == "historical"
        ):
            signed_amount = (amount or 0) * (
                1 if direction == rules.credit_code else -1
            )
            movements_by_number[account_numbers[account_id]].append(
                (posted_at.date() if posted_at else date.min, signed_amount)
            )

    calendar_start = min(
        (
            max(day for day, _ in movements)
            for movements in movements_by_number.values()
        ),
        default=date.max,
    )
    balances = {}
    for number, movements in movements_by_number.items():
        for day in period(rules):
            if rules.ledger_mode == "historical":
                amounts = [
                    signed_amount
                    for posted_date, signed_amount in movements
                    if posted_date <= day
                ]
            else:
                amounts = [
                    signed_amount
                    for _, signed_amount in movements
                    if day >= calendar_start
                ]
            if amounts:
                balances[number, day] = sum(amounts)
    return balances


def reference_bank_balances(
    tables: Tables, account_numbers: dict, rules: Rules
) -> dict[tuple, list]:
    """Return lists of bank balances keyed by account number and day."""

    def filter_lines_by_label(label: str) -> list[tuple]:
        return [
            (account_id, posted_at.date(), amount)
            for account_id, posted_at, line_type, amount, _ in tables["statement_lines"]
            if posted_at
            and line_type
            and line_type.rstrip(" ").lower() == label.lower()
        ]

    fees = defaultdict(list)
    for account_id, day, fee_amount in filter_lines_by_label(rules.fee_label):
        if rules.fee_accounts is None or account_id in rules.fee_accounts:
            fees[account_id, day].append(min(fee_amount or 0, 0))
    balances = defaultdict(list)
    for account_id, day, amount in filter_lines_by_label(rules.balance_label):
        balances[account_numbers.get(account_id), day] += (
            fees.get((account_id, day), [0]) if amount == 0 else [amount or 0]
        )
    for account_id, posted_at, amount, _ in tables["manual_balances"]:
        balances[
            account_numbers.get(account_id), posted_at and posted_at.date()
        ].append(amount or 0)
    return balances


def reference_report(tables: Tables, rules: Rules) -> list[tuple]:
    """Compute (account number, name, last reconciled date, lag) rows by checking every day in the period."""
    account_numbers = {
        account_id: number and number.rstrip(" ")
        for account_id, number, _ in tables["accounts"]
    }
    ledger = reference_ledger_balances(tables, account_numbers, rules)
    bank = reference_bank_balances(tables, account_numbers, rules)
    statement_days = defaultdict(list)
    for account_id, posted_at, *_ in tables["statement_lines"]:
        statement_days[account_numbers.get(account_id)] += (
            [posted_at.date()] if posted_at else []
        )

    def is_reconciled(key: tuple) -> bool:
        bank_balances = bank.get(key, [0] if key in ledger else [])
        return any(
            rules.match_low <= value - ledger.get(key, 0) <= rules.match_high
            for value in bank_balances
        )

    report = set()
    for account_id, _, name in tables["accounts"]:
        number = account_numbers[account_id]
        if (
            number is None
            or number not in statement_days
            or name is None
            or "apl" in name.lower()
        ):
            continue
        last_reconciled = max(
            (day for day in period(rules) if is_reconciled((number, day))), default=None
        )
        lag = (
            (max(statement_days[number]) - last_reconciled).days
            if last_reconciled and statement_days[number]
            else None
        )
        report.add((number, name, last_reconciled, 0 if lag == -1 else lag))
    return list(report)


@examples(8)
@given(
    seed=st.integers(2, 1000),
    rules=varied_rules,
    mode=st.sampled_from(["current", "historical"]),
)
def test_report_matches_reference(spark, seed, rules, mode):
    tables = generate_edge_case_tables(seed)
    rules = replace(rules, ledger_mode=mode)
    report = account_report(create_books(spark, **tables), rules)
    assert to_multiset(report.drop("never_reconciled", "lag_label")) == to_multiset(
        reference_report(tables, rules)
    )


def test_report_matches_reference_over_multi_year_period(spark):
    tables = generate_edge_case_tables(seed=3)
    rules = Rules(
        as_of=date(2033, 1, 1), cutoff=date(2023, 12, 31), ledger_mode="historical"
    )
    report = account_report(create_books(spark, **tables), rules)
    assert to_multiset(report.drop("never_reconciled", "lag_label")) == to_multiset(
        reference_report(tables, rules)
    )


@pytest.mark.parametrize("mode", ["current", "historical"])
@examples(3)
@given(seed=st.integers(2, 1000), rules=varied_rules)
def test_backfill_matches_daily_point_in_time_runs(spark, seed, rules, mode):
    tables, rules = generate_edge_case_tables(seed), replace(
        rules, cutoff=date(2026, 2, 27), ledger_mode=mode
    )
    expected = []
    for day in period(rules):
        snapshot = {
            name: [
                row for row in tables[name] if row[-1] is None or row[-1].date() <= day
            ]
            for name in ("ledger_entries", "statement_lines", "manual_balances")
        }
        lags = {
            number: lag
            for number, _, _, lag in reference_report(
                tables | snapshot, replace(rules, as_of=day)
            )
        }
        expected.append(
            (
                day,
                sum(lag is None or lag > rules.grace_days for lag in lags.values()),
                len(lags),
            )
        )
    assert to_multiset(
        indicator_by_day(create_books(spark, **tables), rules).drop("overdue_ratio")
    ) == to_multiset(expected)
