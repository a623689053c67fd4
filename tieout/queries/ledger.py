"""Queries on the ledger and the account master."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import accounts, ledger, treasury
from tieout.queries.defaults import DEFAULT_RULES
from tieout.rules import Rules
from tieout.sources.books import Books


def attach_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger entries of known accounts, joined to their bank account numbers."""
    books = Books.from_folder(spark, data_dir)
    return accounts.join_account_number(books.ledger_entries, books.accounts)


def account_number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bank account numbers in the account master that differ only by hyphens."""
    return accounts.account_number_collisions(
        Books.from_folder(spark, data_dir).accounts
    )


def active_accounts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return accounts that have a recent ledger entry, with hyphens stripped from their account numbers."""
    books = Books.from_folder(spark, data_dir)
    return accounts.active_accounts(books.ledger_entries, books.accounts, rules)


def daily_net_movement(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute credits minus debits per account ID and day."""
    return ledger.daily_net_movement(
        Books.from_folder(spark, data_dir).ledger_entries, rules
    )


def running_balance(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each account's net movement and running balance for every day with entries."""
    books = Books.from_folder(spark, data_dir)
    daily_movements = ledger.daily_net_movement(books.ledger_entries, rules).drop(
        "entries"
    )
    return accounts.join_account_number(
        ledger.running_balance(daily_movements), books.accounts
    )


def last_movement_date(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest posting date for each known account ID, or null if all its entries are undated."""
    books = Books.from_folder(spark, data_dir)
    totals = ledger.account_totals(books.ledger_entries, rules)
    return accounts.join_account_number(totals, books.accounts).select(
        "account_id", "last_movement_date"
    )


def current_balance(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest ledger balance per bank account number, summed over all account IDs that share it."""
    books = Books.from_folder(spark, data_dir)
    return ledger.current_balance(
        ledger.account_totals(books.ledger_entries, rules), books.accounts
    )


def calendar_days(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the days on which current ledger balances are compared with bank balances."""
    return ledger.calendar_days(current_balance(spark, data_dir, rules), rules)


def spread_current_balance(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Expand each account number's current balance to one row per day of the shared calendar."""
    return ledger.expand_current_balance(current_balance(spark, data_dir, rules), rules)


def historical_balance(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each account number's ledger balance as of each day since the cutoff."""
    books = Books.from_folder(spark, data_dir)
    return ledger.historical_balance(books.ledger_entries, books.accounts, rules)


def average_daily_balance(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute mean and minimum balance and overdrawn days per account number and month, to check interest and fees."""
    books = Books.from_folder(spark, data_dir)
    return treasury.average_daily_balance(books.ledger_entries, books.accounts, rules)


def cash_position(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the daily ledger cash position for operating accounts, investment accounts and both combined."""
    books = Books.from_folder(spark, data_dir)
    return treasury.cash_position(books.ledger_entries, books.accounts, rules)
