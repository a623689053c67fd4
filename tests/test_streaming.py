"""Tests for streaming tables across micro-batches, covering late-arriving data and recovery from mid-batch failures."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tests.support.compare import to_multiset, metric_total
from tests.support.rows import (
    RULES,
    at,
    run_log_entry,
    balance,
    create_books,
    ledger_entry,
    fee,
    jan,
    line,
    manual,
    bank_transaction,
    write_tables,
)
from tieout import Rules, VersionedTable
from tieout.operators.report import account_report
from tieout.sources.books import get_parquet_sources
from tieout.sources.schemas import partition_by_hash
from tieout.streaming.catalog import STREAMING_JOBS, open_streaming_table
from tieout.streaming.live import StreamingTable
from tieout.streaming.report import FACTS, LAST_MOVEMENTS

ACCOUNTS = [
    (1, "1", "Main"),
    (2, "1", "APL Sub"),
    (3, "3", "Other"),
    (178, "178", "Fees"),
]


class RestartingJobHarness:
    """Test harness that recreates a streaming job for each input batch to simulate a process restart."""

    def __init__(
        self, spark: SparkSession, folder: Path, job: str, rules: Rules = RULES
    ):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.rules = rules
        self.accounts = ACCOUNTS

    def open(self) -> StreamingTable:
        sources = get_parquet_sources(str(self.folder / "inbox"))
        streams = [
            sources[feed.name].read_stream(self.spark, feed)
            for feed in STREAMING_JOBS[self.job].feeds
        ]
        master_data = create_books(self.spark, accounts=self.accounts)
        return open_streaming_table(
            self.job, streams, master_data, str(self.folder), self.rules
        )

    def deliver(self, **tables: list[tuple]) -> list[tuple]:
        write_tables(self.folder / "inbox", **tables)
        return self.resume()

    def resume(self) -> list[tuple]:
        streaming_table = self.open()
        streaming_table.catch_up()
        return sorted(map(tuple, streaming_table.table.read().collect()), key=str)


def test_report_reflects_new_entries_late_fees_and_calendar(spark, tmp_path):
    job = RestartingJobHarness(spark, tmp_path, "account_report")

    def ingest_and_get_lags(**tables):
        return {number: lag for number, _, _, lag, _, _ in job.deliver(**tables)}

    first_lines = [balance(1, 9, 100), balance(178, 9, 0), balance(3, 6, 40)]
    first_entries = [
        ledger_entry(1, 8, 1, 100),
        ledger_entry(178, 8, -1, 5),
        ledger_entry(3, 8, 1, 40),
    ]
    assert ingest_and_get_lags(
        ledger_entries=first_entries, statement_lines=first_lines
    ) == {"1": 0, "3": None, "178": None}
    updated_lags = ingest_and_get_lags(
        ledger_entries=[ledger_entry(2, 3, 1, 50)], statement_lines=[fee(178, 9, -5)]
    )
    assert updated_lags == {"1": None, "3": None, "178": 0}


def test_entry_on_one_account_can_shift_calendar_start_for_another(spark, tmp_path):
    job = RestartingJobHarness(spark, tmp_path, "account_report")
    assert (
        job.deliver(
            ledger_entries=[ledger_entry(3, 8, 1, 40)],
            statement_lines=[balance(3, 6, 40)],
        )[0][2]
        is None
    )
    assert job.deliver(ledger_entries=[ledger_entry(1, 5, 1, 1)])[0][2] == jan(6)


def test_historical_report_is_revised_by_backdated_entries_only(spark, tmp_path):
    job = RestartingJobHarness(
        spark, tmp_path, "account_report", replace(RULES, ledger_mode="historical")
    )
    entries = [
        ledger_entry(3, None, 1, 10),
        ledger_entry(3, 4, 1, 30),
        ledger_entry(3, 8, 1, 500),
    ]
    assert job.deliver(
        ledger_entries=entries, statement_lines=[balance(3, 2, 10), balance(3, 6, 40)]
    )[0][2] == jan(6)
    assert job.deliver(ledger_entries=[ledger_entry(3, 5, 1, 7)])[0][2] == jan(2)


def test_report_scans_first_batch_once_and_later_batch_twice(spark, tmp_path):
    job = RestartingJobHarness(spark, tmp_path, "account_report")
    rows_read = []
    for day in (5, 6):
        write_tables(
            tmp_path / "inbox",
            statement_lines=[balance(1, day, amount) for amount in range(10)],
        )
        query = job.open().start("100 milliseconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        rows_read.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
    assert rows_read == [10, 20]


def test_report_prunes_fact_partitions_by_source(spark, tmp_path, monkeypatch):
    original_replace = VersionedTable.replace
    rows_read = {}

    def replace_with_metrics(table, df, *args, **kwargs):
        df.collect()
        rows_read[table.schema.name] = metric_total(df, "numOutputRows", "Scan parquet")
        original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "replace", replace_with_metrics)
    RestartingJobHarness(spark, tmp_path, "account_report").deliver(
        ledger_entries=[ledger_entry(1, 5, 1, 10)],
        statement_lines=[balance(1, 5, amount) for amount in range(100)],
        manual_balances=[manual(1, 6, 10)],
    )
    assert rows_read[LAST_MOVEMENTS.name] == 1
    assert 100 < rows_read["account_report"] < 110


@pytest.mark.parametrize(
    "partition",
    [FACTS.partition, partition_by_hash("account_id")],
    ids=["by source", "buckets alone"],
)
def test_report_with_nulls_and_duplicates_matches_full_recompute_in_either_layout(
    spark, tmp_path, monkeypatch, partition
):
    first_batch = {
        "ledger_entries": [ledger_entry(1, 2, 1, 50)] * 2
        + [ledger_entry(None, 2, 1, 9), ledger_entry(178, 2, None, 5)],
        "statement_lines": [
            balance(1, 5, 107),
            balance(178, 6, 0),
            balance(3, 7, None),
            line(None, None, None, None),
        ],
        "manual_balances": [manual(None, 5, 1), manual(3, None, 1)],
    }
    second_batch = {
        "ledger_entries": [
            ledger_entry(2, 3, 1, 7),
            ledger_entry(2, None, 1, None),
            ledger_entry(99, 1, 1, 1),
        ],
        "statement_lines": [fee(178, 6, -5)] * 2 + [line(None, 4, None, 1)],
        "manual_balances": [manual(3, 8, 0)] * 2,
    }
    job = RestartingJobHarness(spark, tmp_path, "account_report")
    with monkeypatch.context() as patch:
        patch.setattr(
            "tieout.streaming.report.FACTS", replace(FACTS, partition=partition)
        )
        job.deliver(**first_batch)
    actual = job.deliver(**second_batch)
    tables = {name: first_batch[name] + second_batch[name] for name in first_batch}
    assert to_multiset(actual) == to_multiset(
        account_report(create_books(spark, accounts=ACCOUNTS, **tables), RULES)
    )
    assert [row[2] for row in actual] == [jan(5), jan(6), jan(8)]


def test_daily_sums_accumulate_across_batches_without_state_store(spark, tmp_path):
    job = RestartingJobHarness(spark, tmp_path, "daily_net_movement")
    job.deliver(
        ledger_entries=[
            ledger_entry(1, 5, 1, 10),
            ledger_entry(None, None, 1, 4),
            ledger_entry(3, 5, 1, None),
        ]
    )
    actual = job.deliver(
        ledger_entries=[
            ledger_entry(1, 5, -1, 3, recorded=9),
            ledger_entry(None, None, 1, 2),
            ledger_entry(3, 5, 1, None),
        ]
    )
    assert actual == [
        (1, jan(5), 7, 2, 1),
        (3, jan(5), None, 2, 0),
        (None, None, 6, 2, 0),
    ]
    checkpoint_contents = {
        path.name
        for path in (tmp_path / "daily_net_movement" / "_checkpoint").iterdir()
    }
    assert "commits" in checkpoint_contents and "state" not in checkpoint_contents


def test_undated_entry_is_excluded_until_account_has_dated_entry(spark, tmp_path):
    job = RestartingJobHarness(spark, tmp_path, "current_balance")
    assert job.deliver(
        ledger_entries=[ledger_entry(1, 8, 1, 10), ledger_entry(2, None, 1, 500)]
    ) == [("1", jan(8), 10)]
    assert job.deliver(ledger_entries=[ledger_entry(2, 3, -1, 1)]) == [
        ("1", jan(8), 509)
    ]


def test_late_arriving_older_balance_does_not_overwrite_latest(spark, tmp_path):
    job = RestartingJobHarness(spark, tmp_path, "latest_bank_balance")
    latest_balances = job.deliver(statement_lines=[balance(1, 8, 10)])
    same_day_manual_balance = manual(1, datetime(2026, 1, 8, 17), 98)
    assert (
        job.deliver(
            statement_lines=[balance(1, 7, 99)],
            manual_balances=[same_day_manual_balance],
        )
        == latest_balances
    )


def test_bank_transaction_clears_entry_regardless_of_arrival_order(spark, tmp_path):
    job = RestartingJobHarness(spark, tmp_path, "uncleared_entries")
    pending = ledger_entry(1, 2, -1, 20)
    outside_window = ledger_entry(1, 1, -1, 20)
    late_arriving = ledger_entry(2, 4, 1, 30)
    uncleared = job.deliver(
        ledger_entries=[pending, outside_window],
        statement_lines=[bank_transaction(1, 4, 30)],
    )
    assert [row[0] for row in uncleared] == [pending[0], outside_window[0]]
    uncleared = job.deliver(
        ledger_entries=[late_arriving], statement_lines=[bank_transaction(1, 5, -20)]
    )
    assert [row[0] for row in uncleared] == [outside_window[0]]


def test_batch_shuffles_only_stored_match_candidates_once_each(
    spark, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    job = RestartingJobHarness(spark, tmp_path, "uncleared_entries")
    original_replace = VersionedTable.replace
    shuffle_counts = []
    unmatched = ledger_entry(1, 1, 1, 10)
    matched = ledger_entry(1, 7, 1, 20)
    backdated = ledger_entry(3, 1, 1, 30)
    job.deliver(
        ledger_entries=[unmatched, matched],
        statement_lines=[bank_transaction(3, day, 30) for day in (2, 3, 6, 7)],
    )

    def replace_with_metrics(table, df, *args, **kwargs):
        if table.schema.name == "unconfirmed_entries":
            df.collect()
            shuffle_counts.extend(
                metric_total(df, name, "Exchange")
                for name in ("shuffleRecordsWritten", "recordsRead")
            )
        original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "replace", replace_with_metrics)
    uncleared = job.deliver(
        ledger_entries=[backdated], statement_lines=[bank_transaction(1, 9, 20)]
    )
    assert [row[0] for row in uncleared] == [unmatched[0]]
    # Five rows are shuffled: the two matched entries and the bank transactions from Jan 2, 3 and 9.
    assert shuffle_counts == [5, 5]


def test_uncleared_entries_preserve_duplicates_and_skip_incomplete_rows(
    spark, tmp_path
):
    job = RestartingJobHarness(spark, tmp_path, "uncleared_entries")
    duplicate = ledger_entry(1, 2, None, 10)
    cleared = ledger_entry(3, 2, 1, 5)
    incomplete = [
        ledger_entry(None, 2, 1, 10),
        ledger_entry(1, None, 1, 10),
        ledger_entry(1, 2, 1, None),
    ]
    lines = [line(None, 2, None, -10), line(1, None, None, -10), line(1, 2, None, None)]
    job.deliver(
        ledger_entries=[duplicate, cleared, cleared, *incomplete], statement_lines=lines
    )
    matching_lines = [
        bank_transaction(3, 2, 5),
        bank_transaction(3, 2, 5),
        line(3, 5, None, 5),
    ]
    assert (
        job.deliver(ledger_entries=[duplicate], statement_lines=matching_lines)
        == [(duplicate[0], "1", jan(2), -10)] * 2
    )
    assert job.deliver() == [(duplicate[0], "1", jan(2), -10)] * 2


def test_late_success_splits_an_outage_and_a_late_failure_moves_its_start(
    spark, tmp_path
):
    job = RestartingJobHarness(spark, tmp_path, "job_outages")
    failures = [run_log_entry("sync", day, False) for day in (3, 4, 6)]
    assert job.deliver(run_log=[*failures, run_log_entry("sync", 9, True)]) == [
        ("sync", at(3), 3, at(9))
    ]
    assert job.deliver(
        run_log=[
            run_log_entry("sync", 4, True),
            run_log_entry("sync", 2, False),
            failures[2],
        ]
    ) == [
        ("sync", at(2), 3, at(4)),
        ("sync", at(6), 1, at(9)),
    ]


@pytest.mark.parametrize(
    "load_finishes", [False, True], ids=["before the last load", "after the last load"]
)
@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "statement_lines",
            [
                (*[None] * 5, 2, None),
                (jan(9), 1, at(9), "Saldo disponível", 20, 2, at(10)),
            ],
        ),
        ("daily_net_movement", [(1, jan(5), 20, 2, 2)]),
        ("account_report", [("1", "Main", jan(9), 0, False, "0")]),
    ],
)
def test_failed_batch_is_applied_exactly_once_after_restart(
    spark, tmp_path, monkeypatch, name, expected, load_finishes
):
    job = RestartingJobHarness(spark, tmp_path, name)
    original_replace = VersionedTable.replace

    def make_batch() -> dict[str, list[tuple]]:
        lines = [balance(1, 9, 20, loaded=10), line(None, None, None, None)]
        return {
            "ledger_entries": [ledger_entry(1, 5, 1, 10, recorded=6)],
            "statement_lines": lines,
        }

    def replace_with_failure(table, *args, **kwargs):
        if load_finishes or table.schema.name != name:
            original_replace(table, *args, **kwargs)
        if table.schema.name == name:
            raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(VersionedTable, "replace", replace_with_failure)
        job.deliver(**make_batch())
    assert job.deliver(**make_batch()) == expected


def test_on_time_entries_are_reported_uncleared_after_as_of_date_advances(
    spark, tmp_path
):
    def get_uncleared_ids(day: int, **tables) -> list[int]:
        job = RestartingJobHarness(
            spark, tmp_path, "uncleared_entries", replace(RULES, as_of=jan(day))
        )
        return [row[0] for row in (job.deliver(**tables) if tables else job.resume())]

    pending = ledger_entry(1, 5, 1, 10)
    cleared = ledger_entry(1, 5, 1, 20)
    future_dated = ledger_entry(1, 9, 1, 30)
    assert (
        get_uncleared_ids(
            5,
            ledger_entries=[pending, cleared, future_dated],
            statement_lines=[bank_transaction(1, 7, 20)],
        )
        == []
    )
    assert get_uncleared_ids(10) == [pending[0]]
    assert get_uncleared_ids(12, statement_lines=[bank_transaction(1, 6, 10)]) == [
        future_dated[0]
    ]
    assert get_uncleared_ids(11) == []


@pytest.mark.parametrize("mode", ["current", "historical"])
def test_report_matches_full_recompute_when_as_of_date_advances_on_same_checkpoint(
    spark, tmp_path, mode
):
    tables = {
        "ledger_entries": [
            ledger_entry(1, 2, 1, 100),
            ledger_entry(3, 8, 1, 40),
            ledger_entry(178, 2, 1, 0),
        ],
        "statement_lines": [
            balance(1, 5, 100),
            balance(1, 9, 100),
            balance(3, 6, 7),
            balance(178, 3, 9),
        ],
        "manual_balances": [manual(3, 9, 40)],
    }
    for day in (5, 10):
        rules = replace(RULES, as_of=jan(day), ledger_mode=mode)
        job = RestartingJobHarness(spark, tmp_path, "account_report", rules)
        actual = job.deliver(**tables) if day == 5 else job.resume()
        assert to_multiset(actual) == to_multiset(
            account_report(create_books(spark, accounts=ACCOUNTS, **tables), rules)
        )
        assert actual[0][3] == (4 if day == 5 else 0)


@pytest.mark.parametrize("name", ["account_report", "current_balance"])
def test_added_removed_renumbered_and_renamed_accounts_take_effect_on_restart(
    spark, tmp_path, name
):
    tables = {
        "ledger_entries": [
            ledger_entry(1, 8, 1, 100),
            ledger_entry(2, 8, 1, 50),
            ledger_entry(3, 8, 1, 40),
            ledger_entry(4, 2, 1, 7),
        ],
        "statement_lines": [balance(1, 6, 100), balance(3, 9, 40), balance(4, 9, 7)],
    }
    job = RestartingJobHarness(spark, tmp_path, name)
    job.deliver(**tables)
    job.accounts = [(1, "1", "Renamed"), (2, "2", "APL Sub"), (4, "4", "New")]
    expected = {
        "account_report": [
            ("1", "Renamed", jan(6), 0, False, "0"),
            ("4", "New", jan(9), 0, False, "0"),
        ],
        "current_balance": [("1", jan(8), 100), ("2", jan(8), 50), ("4", jan(2), 7)],
    }
    assert job.resume() == expected[name]


def test_uncleared_entries_accept_new_accounts_and_reject_renumbered_accounts(
    spark, tmp_path
):
    job = RestartingJobHarness(spark, tmp_path, "uncleared_entries")
    entry = ledger_entry(4, 2, 1, 7)
    job.deliver()
    job.accounts = [*ACCOUNTS, (4, "4", "New")]
    assert job.deliver(ledger_entries=[entry]) == [(entry[0], "4", jan(2), 7)]
    job.accounts = [*ACCOUNTS, (4, "1", "New")]
    with pytest.raises(ValueError, match="account 4 had number 4;"):
        job.resume()


def test_restart_rejects_rule_changes_other_than_as_of_date(spark, tmp_path):
    RestartingJobHarness(spark, tmp_path, "latest_bank_balance").deliver()
    changed_rules = replace(
        RULES, as_of=jan(20), fee_accounts=None, balance_label="Balance"
    )
    with pytest.raises(ValueError, match="another balance_label, fee_accounts;"):
        RestartingJobHarness(
            spark, tmp_path, "latest_bank_balance", changed_rules
        ).resume()


@pytest.mark.parametrize(
    "name",
    [
        "statement_lines",
        "daily_net_movement",
        "account_report",
        "uncleared_entries",
        "job_outages",
    ],
)
def test_batch_does_not_read_or_rewrite_unaffected_partitions(
    spark, tmp_path, monkeypatch, name
):
    def make_batch(account_id: int, day: int, job_name: str) -> dict[str, list[tuple]]:
        return {
            "ledger_entries": [ledger_entry(account_id, day, 1, 10)],
            "statement_lines": [bank_transaction(account_id, day, 5)],
            "run_log": [run_log_entry(job_name, day, False)],
        }

    job = RestartingJobHarness(spark, tmp_path, name, replace(RULES, as_of=jan(31)))
    job.deliver(**make_batch(1, 2, "sync"))
    existing_files = {file.as_uri() for file in tmp_path.glob("*/load-*/*/*.parquet")}
    result_files_before = set(job.open().table.read().inputFiles())
    original_read = VersionedTable.read
    files_read = set()

    def read_and_track_files(table, *args):
        df = original_read(table, *args)
        # Exclude LAST_MOVEMENTS: the shared calendar start depends on all account numbers, so one date is read for each.
        files_read.update(df.inputFiles() if table.schema != LAST_MOVEMENTS else [])
        return df

    write_tables(tmp_path / "inbox", **make_batch(3, 25, "export"))
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "read", read_and_track_files)
        job.open().catch_up()
    assert result_files_before and set(map(unquote, result_files_before)) <= set(
        map(unquote, existing_files)
    )
    assert not set(map(unquote, existing_files)) & set(map(unquote, files_read))
    assert result_files_before < set(job.open().table.read().inputFiles())


def test_running_query_picks_up_new_files(spark, tmp_path):
    write_tables(tmp_path / "inbox", ledger_entries=[ledger_entry(1, 5, 1, 10)])
    streaming_table = RestartingJobHarness(spark, tmp_path, "daily_net_movement").open()
    query = streaming_table.start("100 milliseconds")
    try:
        query.processAllAvailable()
        get_parquet_sources(str(tmp_path / "inbox"))["ledger_entries"].append(
            create_books(
                spark, ledger_entries=[ledger_entry(1, 5, -1, 3)]
            ).ledger_entries
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(streaming_table.table.read()) == to_multiset(
        [(1, jan(5), 7, 2, 0)]
    )
