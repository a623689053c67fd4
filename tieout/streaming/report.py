"""Streaming reconciliation that updates the account report as rows arrive on any of its three inputs."""

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from tieout.functions.dates import posting_day
from tieout.functions.money import signed_amount, total
from tieout.operators.accounts import (
    account_master_checksum,
    find_accounts_with_same_number,
)
from tieout.operators.bank import (
    MANUAL_FEED,
    STATEMENT_FEED,
    bank_activity,
    is_movement_line,
)
from tieout.operators.ledger import account_totals, current_balance, ledger_timeline
from tieout.operators.report import join_account_names, reconcile_accounts
from tieout.rules import Rules
from tieout.sources import schemas
from tieout.sources.schemas import (
    AMOUNT_TYPE,
    BIGINT,
    DATE,
    MAX_BUCKETS,
    STRING,
    TIMESTAMP_NTZ,
    TOTAL_TYPE,
    TableSchema,
    partition_by_hash,
    columns,
)
from tieout.sources.versioned import VersionedTable
from tieout.sources.workspace import materialize
from tieout.streaming.live import StreamingTable

_LEDGER_SOURCE = "ledger"
_SOURCES = (_LEDGER_SOURCE, STATEMENT_FEED, MANUAL_FEED)

FACTS = TableSchema(
    "report_facts",
    columns(
        source=STRING,
        account_id=BIGINT,
        day=DATE,
        line_type=STRING,
        amount=AMOUNT_TYPE,
        posted_at=TIMESTAMP_NTZ,
        net=TOTAL_TYPE,
    ),
    partition=f"find_in_set(source, '{','.join(_SOURCES)}') * {MAX_BUCKETS} + {partition_by_hash('account_id')}",
)
LAST_MOVEMENTS = TableSchema(
    "report_last_movements",
    columns(account_number=STRING, last_movement_date=DATE),
    keys=("account_number",),
    partition=partition_by_hash("account_number"),
)
STREAMING_REPORT = replace(
    schemas.ACCOUNT_REPORT, partition=partition_by_hash("account_number")
)


def live_account_report(
    entries: DataFrame,
    lines: DataFrame,
    manual: DataFrame,
    *,
    accounts: DataFrame,
    folder: str,
    rules: Rules,
) -> StreamingTable:
    """Maintain the account report over all data received so far.

    The inputs are aggregated into the facts that the report needs: each account ID's ledger total (per day in
    historical mode), its latest statement line, and its distinct balances and fees on or after the cutoff,
    including those after the as-of date. Each batch recomputes the affected account numbers, reading only their
    buckets of facts. The report is fully rebuilt only when the as-of date or the start of the shared calendar
    changes, or when the job restarts with a changed account master.
    """
    facts_table, movements_table, report_table = (
        VersionedTable.inside(entries.sparkSession, folder, schema)
        for schema in (FACTS, LAST_MOVEMENTS, STREAMING_REPORT)
    )
    master_checksum = account_master_checksum(accounts)
    note_suffix = f"{rules.as_of} for {master_checksum}"

    def format_note(start_date: date | None) -> str:
        return f"{start_date} to {note_suffix}"

    def get_last_movements(facts: DataFrame, target_accounts: DataFrame) -> DataFrame:
        # Force a sort-merge join: per-ID rows compress so well that Spark would broadcast far more than its threshold.
        return current_balance(
            account_totals(_facts_to_ledger_entries(facts, rules), rules).hint("merge"),
            target_accounts,
        )

    def rebuild(start_date: date | None) -> None:
        report_table.replace(
            _build_report(_read_stored_facts(facts_table), accounts, start_date, rules),
            note=format_note(start_date),
        )

    def rebuild_if_stale() -> None:
        if facts_table.exists() and not report_table.note().endswith(note_suffix):
            if rules.ledger_mode == "current" and not report_table.note().endswith(
                master_checksum
            ):
                movements_table.replace(
                    get_last_movements(_read_stored_facts(facts_table), accounts)
                )
            rebuild(_get_calendar_start(movements_table.read(), rules))

    def merge_facts(
        batch_df: DataFrame, batch_id: str, partitions: set[int] | None = None
    ) -> None:
        facts_table.replace(
            _aggregate_facts(facts_table.read(partitions).unionByName(batch_df)),
            batch_id,
            partitions,
        )

    def apply_batch(batch_df: DataFrame, batch_id: str) -> None:
        if not report_table.exists():
            merge_facts(batch_df, batch_id)
            rebuild_if_stale()
            return
        changed_keys = materialize(batch_df.select("source", "account_id").distinct())
        merge_facts(batch_df, batch_id, facts_table.partitions_of(changed_keys))
        affected_accounts = materialize(
            find_accounts_with_same_number(accounts, changed_keys.hint("merge"))
        )
        facts = _read_stored_facts(facts_table, affected_accounts)
        if rules.ledger_mode == "current":
            movements_table.upsert(
                get_last_movements(facts, affected_accounts), batch_id
            )
        start_date = _get_calendar_start(movements_table.read(), rules)
        if report_table.note() == format_note(start_date):
            report_table.upsert(
                _build_report(facts, affected_accounts, start_date, rules), batch_id
            )
        else:
            rebuild(start_date)

    stream = _union_as_facts(entries, lines, manual, rules)
    return StreamingTable(
        stream, report_table, apply_batch, rules=rules, on_start=rebuild_if_stale
    )


def _union_as_facts(
    entries: DataFrame, lines: DataFrame, manual: DataFrame, rules: Rules
) -> DataFrame:
    """Union the three inputs into a common schema. Values that the report does not use are set to null."""
    is_in_period = posting_day() >= rules.cutoff
    detail_columns = {
        "day": posting_day(),
        "line_type": col("line_type"),
        "amount": col("amount"),
    }
    ledger_day = (
        greatest(posting_day(), lit(rules.cutoff))
        if rules.ledger_mode == "historical"
        else lit(None)
    )
    ledger_facts = entries.select(
        lit(_LEDGER_SOURCE).alias("source"),
        "account_id",
        "posted_at",
        ledger_day.alias("day"),
        signed_amount(rules).alias("net"),
    )
    statement_facts = lines.withColumn(
        "detailed", is_in_period & ~is_movement_line(rules)
    ).select(
        lit(STATEMENT_FEED).alias("source"),
        "account_id",
        "posted_at",
        *[
            when(col("detailed"), value).alias(name)
            for name, value in detail_columns.items()
        ],
    )
    manual_facts = manual.filter(is_in_period).select(
        lit(MANUAL_FEED).alias("source"),
        "account_id",
        "posted_at",
        posting_day().alias("day"),
        col("balance").alias("amount"),
    )
    return ledger_facts.unionByName(
        statement_facts, allowMissingColumns=True
    ).unionByName(manual_facts, allowMissingColumns=True)


def _aggregate_facts(facts: DataFrame) -> DataFrame:
    """Merge facts that differ only in ``posted_at`` and ``net``. The result can safely be re-aggregated."""
    return facts.groupBy("source", "account_id", "day", "line_type", "amount").agg(
        F.max("posted_at").alias("posted_at"), total("net").alias("net")
    )


def _read_stored_facts(
    table: VersionedTable, accounts: DataFrame | None = None
) -> DataFrame:
    """Read all facts, or only the given accounts' buckets. Filtering on ``source`` prunes other sources' partitions."""
    partitions = set(table.folders())
    if accounts is not None:
        buckets = {
            part % MAX_BUCKETS
            for part in table.partitions_of(
                accounts.withColumn("source", lit(_LEDGER_SOURCE))
            )
        }
        partitions = {part for part in partitions if part % MAX_BUCKETS in buckets}
    source_dfs = []
    for source_index, source in enumerate(_SOURCES, 1):
        # A table created with bucket-only partitioning stores all sources under index 0.
        df = table.read(
            {part for part in partitions if part // MAX_BUCKETS in (0, source_index)}
        )
        source_dfs.append(
            df.filter(col("source") == source).withColumn("source", lit(source))
        )
    return reduce(DataFrame.union, source_dfs)


def _facts_to_ledger_entries(facts: DataFrame, rules: Rules) -> DataFrame:
    """Convert ledger facts to entries that produce the same balances as the original entries."""
    ledger_facts = facts.filter(col("source") == _LEDGER_SOURCE)
    return ledger_facts.withColumns(
        {"direction": lit(rules.credit_code), "amount": col("net")}
    )


def _get_calendar_start(movements: DataFrame, rules: Rules) -> date | None:
    earliest_date = movements.agg(F.min("last_movement_date")).first()[0]
    return earliest_date and max(earliest_date, rules.cutoff)


def _build_report(
    facts: DataFrame, accounts: DataFrame, start_date: date | None, rules: Rules
) -> DataFrame:
    lines = facts.filter(col("source") == STATEMENT_FEED)
    manual = facts.filter(col("source") == MANUAL_FEED).withColumnRenamed(
        "amount", "balance"
    )
    timeline = ledger_timeline(
        _facts_to_ledger_entries(facts, rules),
        accounts,
        rules,
        lit(start_date).cast("date"),
    )
    lag = reconcile_accounts(
        bank_activity(lines, manual, rules), accounts, timeline, rules
    )
    return join_account_names(lag, accounts, rules)
