"""Audit queries on individual ledger entries and the links between accounts."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import audit, transfers
from tieout.queries.defaults import DEFAULT_RULES
from tieout.rules import Rules
from tieout.sources.books import Books


def double_posted_entries(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return entries that duplicate an earlier entry's account, timestamp and amount."""
    return audit.double_posted_entries(
        Books.from_folder(spark, data_dir).ledger_entries, rules
    )


def reversal_pairs(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each reversal with its original entry and the number of days between them."""
    return audit.reversal_pairs(
        Books.from_folder(spark, data_dir).ledger_entries, rules
    )


def unusual_entries(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return entries whose amounts are high outliers for their account, such as data entry errors."""
    return audit.unusual_entries(
        Books.from_folder(spark, data_dir).ledger_entries, rules
    )


def internal_transfers(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return transfers between the organisation's own accounts, identified by their debit and credit legs."""
    books = Books.from_folder(spark, data_dir)
    return transfers.internal_transfers(books.ledger_entries, books.accounts, rules)


def linked_account_groups(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return groups of accounts to reconcile together because transfers or a shared account number connect them."""
    books = Books.from_folder(spark, data_dir)
    legs = transfers.transfer_legs(books.ledger_entries, books.accounts, rules)
    return transfers.linked_account_groups(legs, books.accounts)
