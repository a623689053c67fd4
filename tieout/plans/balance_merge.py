"""Incrementally update the daily balances table without rescanning the ledger history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, when

from tieout.functions.money import zero_if_null, total
from tieout.functions.windows import day_ordered_window
from tieout.operators.accounts import join_account_number
from tieout.operators.ledger import daily_net_movement
from tieout.operators.skew import repartition_by_row_count
from tieout.rules import Rules
from tieout.sources.schemas import (
    BIGINT,
    MAX_BUCKETS,
    TOTAL_TYPE,
    TableSchema,
    partition_by_hash,
    partition_by_days,
    columns,
)
from tieout.sources.versioned import VersionedTable
from tieout.sources.workspace import materialize

# Each account's latest balance and the day number of its first non-null amount. Its balance is null before that day.
_CLOSING_BALANCES_SCHEMA = TableSchema(
    "closings",
    columns(account_id=BIGINT, closing=TOTAL_TYPE, valued_from=BIGINT),
    partition=partition_by_hash("account_id"),
)


def merge_entries(
    balances: VersionedTable,
    entries: DataFrame,
    accounts: DataFrame,
    rules: Rules,
    batch_id: str,
) -> None:
    """Merge newly recorded entries into a ``schemas.DAILY_BALANCES`` table.

    Balances are computed backwards from each account's closing balance, so only the buckets containing the
    batch's accounts are read and rewritten, and only from the quarter of each bucket's earliest new entry onwards.
    The merge is idempotent: it is a no-op if ``batch_id`` has already been committed to the table.

    Raises:
        RuntimeError: An earlier merge was interrupted and must be rerun first.
    """
    if balances.holds(batch_id):
        return
    new_movements = materialize(
        join_account_number(daily_net_movement(entries, rules), accounts)
    )
    closing_balances = _update_closing_balances(balances, new_movements, batch_id)

    batch_partitions = balances.partitions_of(new_movements)
    earliest_by_bucket = {
        part % MAX_BUCKETS: part for part in sorted(batch_partitions, reverse=True)
    }
    affected_partitions = batch_partitions | {
        part
        for part in balances.folders()
        if part >= earliest_by_bucket.get(part % MAX_BUCKETS, part + 1)
    }
    # Both sides have at most one row per account and day, so one shuffle by account_id serves the merge and the window sums.
    daily_movements = new_movements.unionByName(
        balances.read(affected_partitions), allowMissingColumns=True
    )
    merged = (
        repartition_by_row_count(
            daily_movements, ["account_id"], daily_movements.count()
        )
        .groupBy("account_id", "account_number", "day")
        .agg(total("net_movement").alias("net_movement"))
        .join(closing_balances, "account_id")
    )
    net_sum = F.sum("net_movement")
    subsequent_net = zero_if_null(
        net_sum.over(Window.partitionBy("account_id"))
    ) - zero_if_null(net_sum.over(day_ordered_window("account_id")))
    balance = when(
        expr(partition_by_days("day")) >= col("valued_from"),
        col("closing") - subsequent_net,
    )
    balances.replace(
        merged.withColumn("balance", balance), batch_id, affected_partitions
    )


def _update_closing_balances(
    balances: VersionedTable, new_movements: DataFrame, batch_id: str
) -> DataFrame:
    """Apply the batch to the closing balances exactly once and return the balances in the affected buckets."""
    closing_table = VersionedTable(
        balances.spark,
        f"{balances.path}_{_CLOSING_BALANCES_SCHEMA.name}",
        _CLOSING_BALANCES_SCHEMA,
    )
    if (last_batch_id := closing_table.note()) not in (
        "",
        batch_id,
    ) and not balances.holds(last_batch_id):
        raise RuntimeError(
            f"the merge of batch {last_batch_id} did not finish; repeat it first"
        )
    valued_from = when(isnotnull("net_movement"), expr(partition_by_days("day")))
    buckets = closing_table.partitions_of(new_movements)
    updated = (
        closing_table.read(buckets)
        .union(new_movements.select("account_id", "net_movement", valued_from))
        .groupBy("account_id")
        .agg(
            total("closing").alias("closing"), F.min("valued_from").alias("valued_from")
        )
    )
    closing_table.replace(updated, batch_id, buckets, note=batch_id)
    return closing_table.read(buckets)
