"""Tests for batch job outputs, failure handling and idempotency."""

import logging
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from tests.support import worked_example
from tests.support.compare import to_multiset
from tests.support.rows import (
    RULES,
    create_books,
    ledger_entry,
    create_df,
    jan,
    write_tables,
)
from tieout import Books, ExternalTable, VersionedTable
from tieout.operators.differences import daily_differences
from tieout.operators.report import account_report
from tieout.operators.run_log import FAILURE, SUCCESS
from tieout.plans import intake
from tieout.operators.skew import TASK_ROWS_SETTING
from tieout.plans.backfill import backfill_history
from tieout.plans.balance_merge import merge_entries
from tieout.plans.daily_run import RunTargets, run_reconciliation
from tieout.plans.ledger_close import (
    LEDGER_ARCHIVE,
    ArchiveMismatchError,
    ClosableLedger,
)
from tieout.queries.defaults import DEFAULT_RULES
from tieout.queries.ledger import running_balance
from tieout.sources import schemas
from tieout.sources.books import get_parquet_sources
from tieout.sources.external import SchemaError

EVENING = datetime(2026, 1, 10, 23, 30)
LATER = datetime(2026, 1, 10, 23, 40)


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    return get_parquet_sources(
        write_tables(tmp_path_factory.mktemp("example"), **worked_example.TABLES)
    )


@pytest.fixture
def targets(spark, tmp_path):
    return RunTargets.inside(spark, str(tmp_path), contact="team@finance.invalid")


def run(spark, sources, targets, rules, **options):
    run_reconciliation(
        spark, Books.from_sources(spark, sources), targets, rules, **options
    )


def test_failed_run_is_logged_without_writing_history_and_retry_succeeds(
    spark, sources, targets, tmp_path
):
    invalid_sources = sources | {
        "ledger_entries": ExternalTable(str(tmp_path / "nowhere"))
    }
    with pytest.raises(AnalysisException, match="nowhere"):
        run(spark, invalid_sources, targets, RULES, clock=lambda: EVENING)
    assert targets.history.read().isEmpty()

    run(spark, sources, targets, RULES, clock=lambda: LATER)
    assert to_multiset(targets.history.read()) == to_multiset(
        [(jan(10), 5, 14, 5 / 14, LATER)]
    )
    failure, success = (
        targets.run_log.read(spark, schemas.RUN_LOG).orderBy("logged_at").collect()
    )
    assert (failure.run_key, failure.status) == (
        "2026-01-10 23:30:00 - daily_reconciliation",
        FAILURE,
    )
    assert "nowhere" in failure.error_message
    assert success[1:] == (
        "daily_reconciliation",
        jan(10),
        LATER,
        SUCCESS,
        "team@finance.invalid",
        None,
        None,
    )


def test_target_write_failure_is_logged(spark, sources, targets):
    invalid_targets = replace(
        targets, history=ExternalTable(format="no_such_connector")
    )
    with pytest.raises(Exception, match="no_such_connector"):
        run(spark, sources, invalid_targets, RULES)
    assert [
        row.status for row in targets.run_log.read(spark, schemas.RUN_LOG).collect()
    ] == [FAILURE]


def test_run_log_failure_does_not_mask_original_error(
    spark, sources, targets, tmp_path
):
    invalid_sources = sources | {"accounts": ExternalTable(str(tmp_path / "nowhere"))}
    with pytest.raises(AnalysisException, match="nowhere") as exc_info:
        run(
            spark,
            invalid_sources,
            replace(targets, run_log=ExternalTable(format="no_such_connector")),
            RULES,
        )
    assert "no_such_connector" in exc_info.value.__notes__[0]


def test_run_publishes_report_and_appends_to_external_table(
    spark, sources, targets, tmp_path, caplog
):
    external_history = ExternalTable(
        str(tmp_path / "outside"), columns={"overdue_ratio": "share"}
    )
    report = VersionedTable.inside(spark, str(tmp_path), schemas.ACCOUNT_REPORT)
    with caplog.at_level(logging.INFO, "tieout"):
        run(
            spark,
            sources,
            replace(targets, history=external_history, report=report),
            replace(RULES, ledger_mode="historical"),
        )
    assert spark.read.parquet(external_history.path).first().share == 4 / 14
    assert "account_report: 14 rows" in caplog.text


def test_repeated_backfill_keeps_one_row_per_day_and_preserves_other_days(
    spark, sources, targets
):
    earlier_row = (jan(2), 1, 2, 0.5, EVENING)
    targets.history.append(
        create_df(
            spark,
            schemas.INDICATOR_HISTORY,
            [earlier_row, (jan(10), 0, 0, 0.0, EVENING)],
        )
    )
    for executed_at in (EVENING, LATER):
        backfill_history(
            Books.from_sources(spark, sources),
            targets.history,
            replace(RULES, cutoff=jan(5)),
            executed_at,
        )
    history = targets.history.read().orderBy("reference_date").collect()
    assert [row.reference_date.day for row in history] == [2, 5, 6, 7, 8, 9, 10]
    assert (tuple(history[0]), tuple(history[-1])) == (
        earlier_row,
        (jan(10), 5, 14, 5 / 14, LATER),
    )


def test_extract_overwrites_landed_tables_only_on_success(
    spark, sources, awkward_dir, tmp_path
):
    landing_dir = str(tmp_path)
    new_tables = Books.from_folder(spark, awkward_dir)
    intake.extract_sources(spark, Books.from_sources(spark, sources), landing_dir)
    intake.extract_sources(spark, new_tables, landing_dir)
    invalid_tables = Books.from_sources(
        spark, sources | {"monthly_balances": sources["accounts"]}
    )
    with pytest.raises(SchemaError, match="monthly_balances: column period is missing"):
        intake.extract_sources(spark, invalid_tables, landing_dir)
    for schema in (schemas.ACCOUNTS, schemas.STATEMENT_LINES):
        assert to_multiset(
            intake.read_landed_books(spark, landing_dir).table(schema)
        ) == to_multiset(new_tables.table(schema))


def test_run_fails_when_extract_is_missing(spark, targets, tmp_path):
    with pytest.raises(LookupError, match="has not been extracted"):
        run_reconciliation(
            spark,
            intake.read_landed_books(spark, str(tmp_path / "landing")),
            targets,
            RULES,
        )
    assert not targets.history.exists()


def test_validation_accepts_or_quarantines_each_row_exactly_once(
    spark, awkward_dir, tmp_path
):
    tables = Books.from_folder(spark, awkward_dir)
    intake.validate_sources(spark, tables, str(tmp_path))
    for schema, date_col, amount_col in schemas.MONETARY_TABLES:
        accepted = intake.read_accepted_rows(spark, str(tmp_path), schema).collect()
        quarantined = intake.read_quarantined_rows(
            spark, str(tmp_path), schema
        ).collect()
        assert to_multiset(accepted + [row[:-1] for row in quarantined]) == to_multiset(
            tables.table(schema)
        )
        assert all(
            None not in (row.account_id, row[date_col], row[amount_col])
            for row in accepted
        )
        assert "ok" not in {row.verdict for row in quarantined}


def test_merging_out_of_order_and_duplicate_batches_matches_full_recompute(
    spark, awkward_dir, tmp_path
):
    tables = Books.from_folder(spark, awkward_dir)
    balances = VersionedTable.inside(spark, str(tmp_path), schemas.DAILY_BALANCES)
    for batch_index in (2, 0, 2, 1, 1):
        batch_df = tables.ledger_entries.filter(f"entry_id % 3 = {batch_index}")
        merge_entries(balances, batch_df, tables.accounts, RULES, f"part {batch_index}")
    assert to_multiset(balances.read()) == to_multiset(
        running_balance(spark, awkward_dir)
    )


def test_backdated_entry_does_not_rewrite_other_buckets_or_earlier_quarters(
    spark, tmp_path
):
    accounts_df = create_books(
        spark, accounts=[(1, "1", "Main"), (3, "3", "Other")]
    ).accounts
    balances = VersionedTable.inside(spark, str(tmp_path), schemas.DAILY_BALANCES)
    partition_dirs = []
    history = [
        ledger_entry(1, datetime(2024, 5, 1), 1, 100),
        ledger_entry(1, 2, 1, 10),
        ledger_entry(1, 8, 1, 5),
        ledger_entry(3, 9, 1, 7),
    ]
    for batch_id, entries in {
        "history": history,
        "late": [ledger_entry(1, 4, -1, 3)],
    }.items():
        merge_entries(
            balances,
            create_df(spark, schemas.LEDGER_ENTRIES, entries),
            accounts_df,
            RULES,
            batch_id,
        )
        partition_dirs.append(set(balances.folders().values()))
    (rewritten_dir,) = partition_dirs[1] - partition_dirs[0]
    assert len(partition_dirs[0] & partition_dirs[1]) == 2
    assert to_multiset(spark.read.parquet(rewritten_dir)) == to_multiset(
        [
            (1, "1", jan(2), 10, 110),
            (1, "1", jan(4), Decimal(-3), 107),
            (1, "1", jan(8), 5, 112),
        ]
    )


def test_merge_scales_partition_count_with_row_count(
    spark, settings, tmp_path, monkeypatch
):
    settings({TASK_ROWS_SETTING: 50})
    accounts = [(n, str(n), "Main") for n in range(1000)]
    entries = [ledger_entry(n, 2, 1, 10) for n in range(1000)]
    tables = create_books(spark, accounts=accounts, ledger_entries=entries)
    balances = VersionedTable.inside(spark, str(tmp_path), schemas.DAILY_BALANCES)
    monkeypatch.setattr(balances, "replace", Mock())
    merge_entries(balances, tables.ledger_entries, tables.accounts, RULES, "first")
    partition_ids = [
        row.task
        for row in balances.replace.call_args.args[0]
        .selectExpr("spark_partition_id() task")
        .collect()
    ]
    assert (
        len(partition_ids) == 1000
        and max(map(partition_ids.count, set(partition_ids))) <= 100
    )


def test_interrupted_merge_requires_retry_and_applies_exactly_once(
    spark, tmp_path, monkeypatch
):
    tables = create_books(
        spark, accounts=[(1, "1", "Main")], ledger_entries=[ledger_entry(1, 2, 1, 10)]
    )
    balances = VersionedTable.inside(spark, str(tmp_path), schemas.DAILY_BALANCES)

    def merge_batch(batch_id: str) -> None:
        merge_entries(balances, tables.ledger_entries, tables.accounts, RULES, batch_id)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(balances, "replace", Mock(side_effect=OSError("power cut")))
        merge_batch("first")
    with pytest.raises(RuntimeError, match="batch first did not finish"):
        merge_batch("second")
    merge_batch("first")
    assert to_multiset(balances.read()) == to_multiset([(1, "1", jan(2), 10, 10)])


@pytest.mark.parametrize(
    "outside", [False, True], ids=["own history", "outside history"]
)
def test_retry_after_failed_log_write_does_not_duplicate_indicator_row(
    spark, sources, targets, tmp_path, outside
):
    if outside:
        targets = replace(targets, history=ExternalTable(str(tmp_path / "outside")))

    def read_run_timestamps() -> list[datetime]:
        history_df = (
            spark.read.parquet(targets.history.path)
            if outside
            else targets.history.read()
        )
        return sorted(row.executed_at for row in history_df.collect())

    invalid_log_targets = replace(
        targets, run_log=ExternalTable(format="no_such_connector")
    )
    with pytest.raises(Exception, match="no_such_connector"):
        run(spark, sources, invalid_log_targets, RULES, clock=lambda: EVENING)
    run(spark, sources, targets, RULES, clock=lambda: LATER)
    assert read_run_timestamps() == [EVENING if outside else LATER]
    run(spark, sources, targets, RULES, clock=lambda: LATER.replace(minute=50))
    assert len(read_run_timestamps()) == 2


def test_backfill_appends_only_missing_days_to_external_history(
    spark, sources, tmp_path
):
    history = ExternalTable(str(tmp_path / "outside"))
    history.append(
        create_df(spark, schemas.INDICATOR_HISTORY, [(jan(9), 1, 2, 0.5, EVENING)])
    )
    backfill_history(
        Books.from_sources(spark, sources),
        history,
        replace(RULES, cutoff=jan(8)),
        LATER,
    )
    history_df = spark.read.parquet(history.path).select(
        "reference_date", "executed_at"
    )
    assert to_multiset(history_df) == to_multiset(
        [(jan(8), LATER), (jan(9), EVENING), (jan(10), LATER)]
    )


def test_ledger_close_preserves_results_and_entries_after_interruption(
    spark, awkward_dir, tmp_path, monkeypatch
):
    source_tables = Books.from_folder(spark, awkward_dir)
    rules = DEFAULT_RULES
    original_replace = VersionedTable.replace
    ledger = ClosableLedger(spark, str(tmp_path))
    ledger.add(source_tables.ledger_entries, "all")
    ledger.close(rules.active_since, rules)

    def fail_after_archive_write(table, *args, **kwargs):
        original_replace(table, *args, **kwargs)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(VersionedTable, "replace", fail_after_archive_write)
        ledger.close(rules.as_of, rules)
    for _ in range(2):
        ledger = ClosableLedger(spark, str(tmp_path))
        ledger.add(source_tables.ledger_entries, "all")
        ledger.close(rules.cutoff, rules)

    unarchived_df = (
        ledger.live().filter("archived_entries = 0").drop("archived_entries")
    )
    assert to_multiset(ledger.archived()) and to_multiset(unarchived_df) + to_multiset(
        ledger.archived()
    ) == to_multiset(source_tables.ledger_entries)
    closed_tables = Books(
        lambda schema: (
            ledger.live()
            if schema == schemas.LEDGER_ENTRIES
            else source_tables.table(schema)
        )
    )
    for transform in (account_report, daily_differences):
        assert to_multiset(transform(closed_tables, rules)) == to_multiset(
            transform(source_tables, rules)
        )


def test_close_fails_on_corrupt_archive_without_modifying_ledger(spark, tmp_path):
    ledger = ClosableLedger(spark, str(tmp_path))
    ledger.add(
        create_df(
            spark,
            schemas.LEDGER_ENTRIES,
            [ledger_entry(1, 2, 1, 10), ledger_entry(1, 6, -1, 3)],
        ),
        "all",
    )
    ledger.close(jan(5), RULES)
    rows_before = to_multiset(ledger.live())
    archive = VersionedTable.inside(spark, str(tmp_path), LEDGER_ARCHIVE)
    archive.append(archive.read())
    with pytest.raises(ArchiveMismatchError, match="account 1 "):
        ledger.close(jan(9), RULES)
    assert to_multiset(ledger.live()) == rows_before
