"""Streaming table of ledger entries that the bank has not confirmed."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from tieout.operators.accounts import account_numbers, account_master_checksum
from tieout.operators.matching import (
    MATCH_KEYS,
    bank_movements,
    ledger_items,
    split_by_confirmation,
)
from tieout.rules import Rules
from tieout.sources.schemas import (
    AMOUNT_TYPE,
    BIGINT,
    DATE,
    STRING,
    TableSchema,
    partition_by_days,
    columns,
    day_number,
)
from tieout.sources.versioned import VersionedTable
from tieout.sources.workspace import materialize
from tieout.streaming.live import StreamingTable

BANK_LOTS = TableSchema(
    "bank_lots",
    columns(account_number=STRING, day=DATE, amount=AMOUNT_TYPE),
    partition=partition_by_days("day"),
)
UNCLEARED_ENTRIES = TableSchema(
    "uncleared_entries",
    columns(entry_id=BIGINT, account_number=STRING, day=DATE, amount=AMOUNT_TYPE),
    partition=partition_by_days("day"),
)
UNCONFIRMED_ENTRIES = replace(UNCLEARED_ENTRIES, name="unconfirmed_entries")
ACCOUNT_NUMBER_MAPPING = TableSchema(
    "uncleared_numbering", columns(account_id=BIGINT, account_number=STRING)
)


def live_uncleared_entries(
    entries: DataFrame,
    lines: DataFrame,
    *,
    accounts: DataFrame,
    folder: str,
    rules: Rules,
    wait_days: int = 3,
) -> StreamingTable:
    """Maintain the entries at least ``wait_days`` old with no matching bank movement within ``wait_days`` after posting.

    A stream-stream outer join would need a watermark and could not retract an entry once emitted.
    Here a confirmation removes the entry from the table, however late it arrives.

    All unconfirmed entries are stored, and the output table holds those that are old enough on the as-of
    date. Each batch reads and rewrites only the posting days within ``wait_days`` of its own. A stored entry
    has already been compared with all earlier movements, so it is rematched only if a new one falls in its window.

    Rows are matched on the account number in effect when they arrived. New accounts are picked up on the next
    start, but startup fails if an existing account's number has been removed or changed.
    """
    lots_table, pending_table, table, mapping_table = (
        VersionedTable.inside(entries.sparkSession, folder, schema)
        for schema in (
            BANK_LOTS,
            UNCONFIRMED_ENTRIES,
            UNCLEARED_ENTRIES,
            ACCOUNT_NUMBER_MAPPING,
        )
    )
    last_due_day = day_number(rules.as_of) - wait_days
    master_checksum = account_master_checksum(accounts)

    def refresh_partitions(days: set[int]) -> None:
        table.replace(
            pending_table.read({day for day in days if day <= last_due_day}),
            partitions=days,
            note=str(last_due_day),
        )

    def validate_and_refresh() -> None:
        if mapping_table.note() != master_checksum:
            current_mapping = account_numbers(accounts).dropna()
            if mismatch := mapping_table.read().subtract(current_mapping).first():
                raise ValueError(
                    f"account {mismatch.account_id} had number {mismatch.account_number}; use a new folder"
                )
            mapping_table.replace(current_mapping, note=master_checksum)
        if table.exists() and (prev_due_day := int(table.note())) != last_due_day:
            refresh_partitions(
                set(
                    range(
                        min(prev_due_day, last_due_day) + 1,
                        max(prev_due_day, last_due_day) + 1,
                    )
                )
            )

    def apply_batch(batch_df: DataFrame, batch_id: str) -> None:
        batch_df = materialize(batch_df)
        new_entries = batch_df.filter("entry_id IS NOT NULL")
        new_movements = batch_df.filter("entry_id IS NULL").select(*MATCH_KEYS)
        bank_days = lots_table.partitions_of(new_movements)
        lots_table.replace(
            lots_table.read(bank_days).union(new_movements).distinct(),
            batch_id,
            bank_days,
        )

        lags = range(wait_days + 1)
        ledger_days = pending_table.partitions_of(new_entries)
        rematch_days = {day - lag for day in bank_days for lag in lags}
        candidate_entries = pending_table.read(rematch_days).union(new_entries)
        candidate_lots = lots_table.read(
            bank_days | {day + lag for day in ledger_days for lag in lags}
        )
        _, unconfirmed = split_by_confirmation(
            candidate_entries, candidate_lots, wait_days, distinct_lots=True
        )
        affected_days = ledger_days | rematch_days
        pending_table.replace(
            unconfirmed.union(pending_table.read(affected_days - rematch_days)),
            batch_id,
            affected_days,
        )
        refresh_partitions(affected_days)

    unbounded_rules = replace(rules, as_of=date.max)
    items = ledger_items(entries, accounts, unbounded_rules).select(
        "entry_id", *MATCH_KEYS
    )
    movements = bank_movements(lines, accounts, unbounded_rules).select(*MATCH_KEYS)
    stream = items.unionByName(movements, allowMissingColumns=True)
    return StreamingTable(
        stream, table, apply_batch, rules=rules, on_start=validate_and_refresh
    )
