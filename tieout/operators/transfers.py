"""Detect transfers between the organisation's own accounts and group the accounts they link."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tieout.functions.money import is_credit
from tieout.operators.accounts import account_numbers
from tieout.operators.graph import connected_components
from tieout.operators.skew import join_summary
from tieout.rules import Rules


def transfer_legs(entries: DataFrame, accounts: DataFrame, rules: Rules) -> DataFrame:
    """Pair a debit and a credit on different accounts when no other entry shares their timestamp and amount."""
    credit = is_credit(rules)
    entry_id = col("entry_id")
    account_id = col("account_id")
    return (
        entries.filter("posted_at IS NOT NULL AND amount > 0")
        .join(accounts.select("account_id"), "account_id", "left_semi")
        .groupBy("posted_at", "amount")
        .agg(
            count("*").alias("legs"),
            F.max(when(~credit, entry_id)).alias("debit_entry_id"),
            F.max(when(credit, entry_id)).alias("credit_entry_id"),
            F.max(when(~credit, account_id)).alias("from_account_id"),
            F.max(when(credit, account_id)).alias("to_account_id"),
        )
        .filter("legs = 2 AND from_account_id != to_account_id")
        .select(
            "debit_entry_id",
            "credit_entry_id",
            "from_account_id",
            "to_account_id",
            "posted_at",
            "amount",
        )
    )


def internal_transfers(
    entries: DataFrame, accounts: DataFrame, rules: Rules
) -> DataFrame:
    """Return :func:`transfer_legs` with a ``same_number`` flag.

    The flag marks transfers within one account number, which never appear on a bank statement.
    """
    legs = transfer_legs(entries, accounts, rules)
    numbers = account_numbers(accounts)
    return (
        legs.join(numbers.toDF("from_account_id", "from_number"), "from_account_id")
        .join(numbers.toDF("to_account_id", "to_number"), "to_account_id")
        .selectExpr(*legs.columns, "(from_number = to_number) IS TRUE AS same_number")
    )


def linked_account_groups(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Group accounts connected by transfers or shared account numbers, using the lowest account ID as group ID."""
    numbered_accounts = account_numbers(accounts).filter("account_number IS NOT NULL")
    # Linking each account to the lowest ID with the same account number connects them with one edge per account.
    min_ids = numbered_accounts.groupBy("account_number").agg(
        F.min("account_id").alias("anchor")
    )
    shared_numbers = join_summary(
        numbered_accounts, min_ids, ["account_number"]
    ).filter("account_id != anchor")
    edges = transfers.select("from_account_id", "to_account_id").union(
        shared_numbers.select("account_id", "anchor")
    )

    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "account_id"
    )
    groups = components.groupBy("root").agg(
        F.min("account_id").alias("group_id"), count("*").alias("group_size")
    )
    return accounts.join(
        join_summary(components, groups, ["root"]), "account_id", "left"
    ).selectExpr(
        "account_id",
        "coalesce(group_id, account_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
