"""Tests for line matching: nearest-date matching, split payments and match suggestions."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support.compare import run_sql
from tests.support.rows import RULES, create_books, ledger_entry, jan, bank_transaction
from tieout.models.suggestions import ERROR_TYPES, suggest_matches
from tieout.operators.matching import (
    get_ledger_and_bank_items,
    get_unmatched_items,
    match_nearest_first,
)
from tieout.operators.skew import TASK_ROWS_SETTING
from tieout.operators.splits import match_split_payments
from tieout.operators.subsets import _search_blocks, find_subset_with_sum
from tieout.queries import matching as queries
from tieout.queries.defaults import DEFAULT_RULES
from tieout.queries.matching_sql import BANK_ITEMS_SQL, MATCH_LINES_IN_ROUNDS_SQL

ACCOUNTS = [(account_id, str(account_id), "Main") for account_id in range(1, 41)]


def test_matching_prefers_nearest_date_then_lowest_entry_id(spark):
    entries = [
        ledger_entry(1, 1, 1, 10),
        ledger_entry(1, 2, 1, 10),
        ledger_entry(1, 2, 1, 10),
        ledger_entry(1, 2, 1, 10),
        ledger_entry(1, 2, 1, 10),
    ]
    lines = [
        bank_transaction(1, day, 10, loaded_at)
        for day in (2, 4, 7, 8)
        for loaded_at in (9, 10)
    ]
    tables = create_books(
        spark, accounts=ACCOUNTS, ledger_entries=entries, statement_lines=lines
    )
    matches = (
        match_nearest_first(*get_ledger_and_bank_items(tables, RULES), RULES)
        .orderBy("entry_id")
        .collect()
    )
    assert [row.bank_day for row in matches] == [None, jan(2), jan(4), jan(7), None]


def test_split_payments_are_matched_without_reusing_items(spark):
    def create_entries(account_id: int, hour: int, *amounts: int) -> list[tuple]:
        return [
            ledger_entry(account_id, datetime(2026, 1, 3, hour), 1, amount)
            for amount in amounts
        ]

    simple_split = create_entries(1, 9, 10, 20, 30)
    large_split = create_entries(5, 9, *[1] * 300)
    extra_entry, *subset_split = create_entries(2, 9, 500, 11, 22)
    same_day_split = [extra_entry, *create_entries(2, 15, -8)]
    multi_day_split = [
        ledger_entry(3, 2, 1, 15),
        ledger_entry(3, 4, 1, 25),
        ledger_entry(3, 7, 1, 35),
    ]
    first_candidate = create_entries(4, 9, 3, 4)
    second_candidate = create_entries(4, 10, 2, 5)
    outside_window = create_entries(6, 9, 1, 2)
    already_matched = create_entries(7, 9, 5, 6) + create_entries(7, 11, 11)
    entries_with_nulls = [
        ledger_entry(1, None, 1, 60),
        ledger_entry(None, 3, 1, 60),
        ledger_entry(1, datetime(2026, 1, 3, 9), 1, None),
    ]
    expected = {
        (jan(3), 60): simple_split,
        (jan(3), 300): large_split,
        (jan(8), 33): subset_split,
        (jan(4), 492): same_day_split,
        (jan(7), 75): multi_day_split,
        (jan(3), 7): first_candidate,
    }
    tables = create_books(
        spark,
        accounts=ACCOUNTS,
        ledger_entries=sum(
            expected.values(),
            second_candidate + outside_window + already_matched + entries_with_nulls,
        ),
        statement_lines=[
            *[
                bank_transaction(1, 3, 60),
                bank_transaction(2, 8, 33),
                bank_transaction(2, 4, 492),
                bank_transaction(4, 3, 7),
                bank_transaction(4, 3, 7),
            ],
            *[
                bank_transaction(3, 7, 75),
                bank_transaction(5, 3, 300),
                bank_transaction(6, 9, 3),
                bank_transaction(7, 3, 11),
            ],
        ],
    )
    parts = match_split_payments(
        *get_unmatched_items(*get_ledger_and_bank_items(tables, RULES), RULES), RULES
    ).collect()
    actual = defaultdict(set)
    for part in parts:
        actual[part.bank_day, part.bank_amount].add(part.entry_id)
    assert actual == {key: {row[0] for row in rows} for key, rows in expected.items()}
    assert all(
        part.split_id in actual[part.bank_day, part.bank_amount] for part in parts
    )


def test_splits_on_edge_case_data_sum_to_bank_amount_and_use_only_unmatched_items(
    spark, awkward_dir
):
    entries = run_sql(MATCH_LINES_IN_ROUNDS_SQL, awkward_dir).to_pylist()
    unmatched_amounts = {
        row["entry_id"]: row["amount"] for row in entries if row["bank_day"] is None
    }
    transaction_counts = Counter(
        tuple(row.values()) for row in run_sql(BANK_ITEMS_SQL, awkward_dir).to_pylist()
    )
    transaction_counts.subtract(
        (row["account_number"], row["bank_day"], row["amount"])
        for row in entries
        if row["bank_day"]
    )

    splits = defaultdict(list)
    for row in queries.match_split_payments(spark, awkward_dir).collect():
        splits[row.split_id].append(row)
    assert splits
    for parts in splits.values():
        split_keys = {
            (part.account_number, part.bank_day, part.bank_amount, part.parts)
            for part in parts
        }
        ((account_number, bank_day, bank_amount, part_count),) = split_keys
        assert part_count == len(parts) > 1
        assert (
            sum(unmatched_amounts.pop(part.entry_id) for part in parts) == bank_amount
        )
        assert all(0 <= (bank_day - part.day).days <= 5 for part in parts)
        transaction_counts[account_number, bank_day, bank_amount] -= 1
    assert min(transaction_counts.values()) >= 0


@given(
    st.lists(st.integers(-60, 60).filter(bool), max_size=40),
    st.integers(-900, 900),
    st.sampled_from([1, 10**14]),
)
def test_subset_sum_finds_solution_whenever_one_exists(amounts, target, scale):
    subset_sums = {0}
    for amount in amounts:
        subset_sums |= {total + amount for total in subset_sums}
    indices = find_subset_with_sum(
        [scale * amount for amount in amounts], scale * target
    )
    assert (indices is not None) == (target in subset_sums)
    assert indices is None or sum(amounts[index] for index in set(indices)) == target


@pytest.mark.parametrize(
    "task_rows", [500_000, 10], ids=["one task per block", "blocks dealt out"]
)
def test_split_matching_leaves_no_matchable_transactions(spark, settings, task_rows):
    rng = random.Random(8)
    entries = [ledger_entry(1, 3, 1, amount) for amount in (10, 20, 700, 900)]
    entries += [ledger_entry(2, 3, 1, amount) for amount in (11, 22, 100, 250)]
    lines = [
        bank_transaction(1, 3, 30),
        bank_transaction(2, 3, 33),
        bank_transaction(2, 3, 350),
    ]

    def random_timestamp() -> datetime:
        return datetime(2025, 12, 8) + timedelta(
            days=rng.randrange(30), hours=rng.choice([0, 0, 9])
        )

    for account_id in range(3, 20):
        entries += [
            ledger_entry(
                account_id,
                random_timestamp(),
                rng.choice([1, 1, -1]),
                rng.randint(1, 25),
            )
            for _ in range(40)
        ]
        lines += [
            bank_transaction(
                account_id,
                random_timestamp(),
                rng.choice([-40, 26, 26, 26, 50, 77, 300]),
            )
            for _ in range(25)
        ]
    settings({TASK_ROWS_SETTING: task_rows})
    tables = create_books(
        spark, accounts=ACCOUNTS, ledger_entries=entries, statement_lines=lines
    )
    unmatched_ledger_df, unmatched_bank_df = get_unmatched_items(
        *get_ledger_and_bank_items(tables, RULES), RULES
    )
    remaining_entries = {row.entry_id: row for row in unmatched_ledger_df.collect()}
    transaction_counts = {row[:3]: row.bank_left for row in unmatched_bank_df.collect()}

    splits = defaultdict(list)
    for part in match_split_payments(
        unmatched_ledger_df, unmatched_bank_df, RULES
    ).collect():
        splits[
            part.split_id,
            part.account_number,
            part.bank_day,
            part.bank_amount,
            part.parts,
        ].append(part.entry_id)
    for (_, account_number, day, amount, part_count), entry_ids in splits.items():
        parts = [remaining_entries.pop(entry_id) for entry_id in entry_ids]
        assert len(parts) == part_count and sum(part.amount for part in parts) == amount
        assert all(
            part.account_number == account_number and 0 <= (day - part.day).days <= 5
            for part in parts
        )
        transaction_counts[account_number, day, amount] -= 1
    assert min(transaction_counts.values()) == 0 < max(transaction_counts.values())
    assert sorted(
        row.amount
        for row in remaining_entries.values()
        if row.account_number in ("1", "2")
    ) == [700, 900]
    for account_number, day, amount in (
        key for key, count in transaction_counts.items() if count
    ):
        subset_sums = {0}
        for row in remaining_entries.values():
            if row.account_number == account_number and 0 <= (day - row.day).days <= 5:
                subset_sums |= {total + row.amount for total in subset_sums}
        assert amount not in subset_sums


def test_subset_search_uses_multiple_partitions_for_small_input(spark):
    entries = [
        ledger_entry(account[0], 3, 1, amount)
        for account in ACCOUNTS
        for amount in (10, 20)
    ]
    lines = [bank_transaction(account[0], 3, 30) for account in ACCOUNTS]
    tables = create_books(
        spark, accounts=ACCOUNTS, ledger_entries=entries, statement_lines=lines
    )
    ledger_df, bank_df = (
        df.selectExpr("*", "1L AS left")
        for df in get_ledger_and_bank_items(tables, RULES)
    )
    even_df, odd_df = (
        _search_blocks(ledger_df, bank_df.drop("posted_at"), parity, RULES)
        for parity in range(2)
    )
    partition_ids = [
        row[0]
        for df in (even_df, odd_df)
        for row in df.selectExpr("spark_partition_id()").collect()
    ]
    assert len(partition_ids) == len(entries) and len(set(partition_ids)) >= 4


def test_suggestions_match_duplicates_fall_back_to_next_best_and_skip_unrelated_entries(
    spark,
):
    def make_timestamp(day: int, second: int = 0) -> datetime:
        return datetime(2026, 1, day, 10, 15, second)

    # Exact matches for training: both sides have the same time of day, and one in five clears a day later.
    entries = [
        ledger_entry(40, make_timestamp(2), 1, 1_000_000 + 1111 * n) for n in range(50)
    ]
    lines = [
        bank_transaction(40, make_timestamp(2 + (n % 5 == 0)), 1_000_000 + 1111 * n)
        for n in range(50)
    ]
    duplicate_entries, competing_entries = (
        [ledger_entry(id_, make_timestamp(5), -1, "77.13") for _ in range(n)]
        for id_, n in ((1, 3), (2, 2))
    )
    wrong_account_entries = [
        ledger_entry(4, make_timestamp(7), 1, "55.55") for _ in range(6)
    ]
    # Totals where one component amount has two adjacent digits transposed.
    transpositions = {
        "350.61": "170.61",
        "10.80": "640.80",
        "16.19": "17.00",
        "17.00": "16.19",
        "5.00": "5.09",
    }
    transposed_entries = [
        ledger_entry(20 + n, make_timestamp(8), 1, ledger_amount)
        for n, ledger_amount in enumerate(transpositions)
    ]
    lines += [
        bank_transaction(20 + n, make_timestamp(8), bank_amount)
        for n, bank_amount in enumerate(transpositions.values())
    ]
    entries += [
        *duplicate_entries,
        *competing_entries,
        *wrong_account_entries,
        *transposed_entries,
        ledger_entry(3, make_timestamp(5), -1, "1004.51"),
    ]
    lines += [
        bank_transaction(1, make_timestamp(5, second), "77.13") for second in range(3)
    ]
    lines += [
        bank_transaction(2, make_timestamp(5), "77.13"),
        bank_transaction(2, make_timestamp(6), "77.13"),
        bank_transaction(3, make_timestamp(5), "-6050.00"),
    ]
    lines += [
        bank_transaction(account_id, make_timestamp(7), "55.55")
        for account_id in range(10, 16)
    ]

    tables = create_books(
        spark, accounts=ACCOUNTS, ledger_entries=entries, statement_lines=lines
    )
    suggestions = (
        suggest_matches(*get_ledger_and_bank_items(tables, RULES), RULES)
        .orderBy("entry_id")
        .collect()
    )
    assert [row.entry_id for row in suggestions] == [
        row[0]
        for row in duplicate_entries
        + competing_entries
        + wrong_account_entries
        + transposed_entries
    ]
    assert [(row.bank_number, row.bank_day.day) for row in suggestions[:5]] == [
        ("1", 5)
    ] * 3 + [("2", 5), ("2", 6)]
    assert sorted(row.bank_number for row in suggestions[5:11]) == [
        str(number) for number in range(10, 16)
    ]


def test_suggestions_recover_matches_for_misposted_entries(spark):
    # Synthetic payments, some with injected posting errors and some with no matching record.
    rng = random.Random(5)
    entries = [ledger_entry(None, None, None, None)]
    lines = [bank_transaction(1, None, 5)]
    ground_truth = {}
    for _ in range(3000):
        account_id = rng.randint(1, 40)
        cents = rng.randint(1000, 99_999)
        posted_at = datetime(2025, 12, 1) + timedelta(minutes=rng.randrange(80 * 1440))
        cleared_at = posted_at + timedelta(days=rng.choice([0, 0, 0, 0, 1, 3]))
        error_type = rng.choice([*ERROR_TYPES, "unbooked", "uncleared"] + 20 * [None])
        ledger_cents = (
            int(str(cents)[1::-1] + str(cents)[2:])
            if error_type == "wrong_digits"
            else cents
        )
        cleared_at += timedelta(days=8 if error_type == "wrong_date" else 0)
        ledger_account_id = (
            account_id % 40 + 1 if error_type == "wrong_account" else account_id
        )
        row = ledger_entry(
            ledger_account_id,
            posted_at,
            -1 if error_type == "wrong_sign" else 1,
            Decimal(ledger_cents) / 100,
        )
        entries += [] if error_type == "unbooked" else [row]
        lines += (
            []
            if error_type == "uncleared"
            else [bank_transaction(account_id, cleared_at, Decimal(cents) / 100)]
        )
        if (
            error_type
            and error_type.startswith("wrong")
            and (error_type != "wrong_digits" or ledger_cents != cents)
        ):
            ground_truth[row[0]] = (
                str(account_id),
                cleared_at.date(),
                Decimal(cents) / 100,
                error_type,
            )

    tables = create_books(
        spark,
        accounts=ACCOUNTS,
        ledger_entries=entries,
        statement_lines=lines + lines[:50],
    )
    suggestions = suggest_matches(
        *get_ledger_and_bank_items(tables, DEFAULT_RULES), DEFAULT_RULES
    ).collect()
    true_positives = sum(
        ground_truth.get(s.entry_id)
        == (s.bank_number, s.bank_day, s.bank_amount, s.mistake)
        for s in suggestions
    )
    assert true_positives >= 0.98 * len(suggestions) and true_positives >= 0.95 * len(
        ground_truth
    )
    assert len({s.entry_id for s in suggestions}) == len(suggestions)
    assert len(
        {(s.bank_number, s.bank_day, s.bank_amount) for s in suggestions}
    ) == len(suggestions)
