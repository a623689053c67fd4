"""Streaming balances. The state store holds at most one row per account; daily aggregates are kept in their table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tieout.functions.dates import posting_day
from tieout.functions.money import total
from tieout.operators.accounts import (
    account_master_checksum,
    find_accounts_with_same_number,
)
from tieout.operators.feeds import balance_readings, latest_bank_balance
from tieout.operators.ledger import account_totals, current_balance, daily_net_movement
from tieout.rules import Rules
from tieout.sources.schemas import (
    AMOUNT_TYPE,
    BIGINT,
    DATE,
    STRING,
    TIMESTAMP_NTZ,
    TOTAL_TYPE,
    TableSchema,
    partition_by_hash,
    partition_by_days,
    columns,
)
from tieout.sources.versioned import VersionedTable
from tieout.sources.workspace import materialize
from tieout.streaming.live import StreamingTable

DAILY_NET_MOVEMENT = TableSchema(
    "daily_net_movement",
    columns(
        account_id=BIGINT,
        day=DATE,
        net_movement=TOTAL_TYPE,
        entries=BIGINT,
        late_entries=BIGINT,
    ),
    keys=("account_id", "day"),
    partition=partition_by_days("day", 14),
)
ACCOUNT_TOTALS = TableSchema(
    "account_totals",
    columns(account_id=BIGINT, last_movement_date=DATE, ledger_balance=TOTAL_TYPE),
    keys=("account_id",),
    partition=partition_by_hash("account_id"),
)
CURRENT_BALANCE = TableSchema(
    "current_balance",
    columns(account_number=STRING, last_movement_date=DATE, ledger_balance=TOTAL_TYPE),
    keys=("account_number",),
    partition=partition_by_hash("account_number"),
)
LATEST_BANK_BALANCE = TableSchema(
    "latest_bank_balance",
    columns(
        account_id=BIGINT,
        posted_at=TIMESTAMP_NTZ,
        bank_balance=AMOUNT_TYPE,
        feed=STRING,
    ),
    keys=("account_id",),
    partition=partition_by_hash("account_id"),
)


def live_daily_net_movement(
    entries: DataFrame, *, folder: str, rules: Rules
) -> StreamingTable:
    """Maintain the daily net movement per account ID, with a count of entries recorded after their posting day.

    Any day can be updated, so a stateful aggregation would duplicate the whole table in the state store. Instead,
    each batch's sums are added to the stored totals, and only the affected partitions are read and rewritten.
    """
    table = VersionedTable.inside(entries.sparkSession, folder, DAILY_NET_MOVEMENT)
    late_count = count_if(col("recorded_at").cast("date") > posting_day()).alias(
        "late_entries"
    )
    counts = [F.sum(name).alias(name) for name in ("entries", "late_entries")]

    def apply_batch(batch_df: DataFrame, batch_id: str) -> None:
        daily = daily_net_movement(batch_df, rules, late_count)
        affected_partitions = None
        if table.exists():
            daily = materialize(daily)
            affected_partitions = table.partitions_of(daily)
            combined = table.read(affected_partitions).unionByName(daily)
            daily = combined.groupBy(*DAILY_NET_MOVEMENT.keys).agg(
                total("net_movement").alias("net_movement"), *counts
            )
        table.replace(daily, batch_id, affected_partitions)

    return StreamingTable(entries, table, apply_batch, rules=rules)


def live_current_balance(
    entries: DataFrame, *, accounts: DataFrame, folder: str, rules: Rules
) -> StreamingTable:
    """Maintain the consolidated ledger balance per account number, recomputing only those a batch affects.

    Totals are stored per account ID, including IDs missing from the account master, so balances can be
    rebuilt when the job restarts with a changed master.
    """
    totals_table = VersionedTable.inside(entries.sparkSession, folder, ACCOUNT_TOTALS)
    table = VersionedTable.inside(entries.sparkSession, folder, CURRENT_BALANCE)
    master_checksum = account_master_checksum(accounts)

    def rebuild_if_stale() -> None:
        if totals_table.exists() and table.note() != master_checksum:
            table.replace(
                current_balance(totals_table.read(), accounts), note=master_checksum
            )

    def apply_batch(updates: DataFrame, batch_id: str) -> None:
        updates = totals_table.upsert(updates, batch_id)
        if table.note() == master_checksum:
            table.upsert(
                current_balance(
                    totals_table.read(),
                    find_accounts_with_same_number(accounts, updates),
                ),
                batch_id,
            )
        else:
            rebuild_if_stale()

    return StreamingTable(
        account_totals(entries, rules),
        table,
        apply_batch,
        "update",
        rules,
        rebuild_if_stale,
    )


def live_latest_bank_balance(
    lines: DataFrame, manual: DataFrame, *, folder: str, rules: Rules
) -> StreamingTable:
    """Maintain the latest bank balance per account ID. A late-arriving older balance does not overwrite it."""
    table = VersionedTable.inside(lines.sparkSession, folder, LATEST_BANK_BALANCE)
    latest_balances = latest_bank_balance(balance_readings(lines, manual, rules))
    return StreamingTable(latest_balances, table, table.upsert, "update", rules)
