"""Queries on the two bank feeds: statement lines and manual balances."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import bank, feeds
from tieout.operators.accounts import join_account_number
from tieout.queries.defaults import DEFAULT_RULES
from tieout.rules import Rules
from tieout.sources.books import Books


def available_balances(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the unadjusted statement balances for known accounts."""
    books = Books.from_folder(spark, data_dir)
    return join_account_number(
        bank.available_balances(books.statement_lines, rules), books.accounts
    )


def pending_fees(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the pending-fee lines for known accounts since the cutoff."""
    books = Books.from_folder(spark, data_dir)
    return join_account_number(
        bank.pending_fees(books.statement_lines, rules), books.accounts
    )


def manual_bank_balances(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the manually entered balances for known accounts since the cutoff."""
    books = Books.from_folder(spark, data_dir)
    return join_account_number(
        bank.manual_bank_balances(books.manual_balances, rules), books.accounts
    )


def apply_pending_fees(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the statement balances for known accounts after applying the pending-fee rule."""
    books = Books.from_folder(spark, data_dir)
    lines = books.statement_lines
    adjusted = bank.apply_pending_fees(
        bank.available_balances(lines, rules), bank.pending_fees(lines, rules), rules
    )
    return join_account_number(adjusted, books.accounts)


def bank_balances(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the union of fee-adjusted statement balances and manually entered balances."""
    books = Books.from_folder(spark, data_dir)
    return join_account_number(
        bank.bank_balances(books.statement_lines, books.manual_balances, rules),
        books.accounts,
    )


def last_statement_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of the latest statement line for each account number."""
    books = Books.from_folder(spark, data_dir)
    return bank.last_statement_date(books.statement_lines, books.accounts)


def bank_balance_carry_forward(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one bank balance per account ID and calendar day, forward-filling missing days."""
    books = Books.from_folder(spark, data_dir)
    return feeds.forward_fill_balances(
        feeds.balance_readings(books.statement_lines, books.manual_balances, rules),
        rules,
    )


def feed_conflicts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find days on which an account number has conflicting bank balances."""
    books = Books.from_folder(spark, data_dir)
    reported_balances = bank.reported_balances(
        books.statement_lines, books.manual_balances, rules
    )
    return feeds.feed_conflicts(reported_balances, books.accounts, rules)


def stale_statement_feeds(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find account numbers with no statement lines for over three days, and summarize ledger activity since then."""
    books = Books.from_folder(spark, data_dir)
    return feeds.stale_statement_feeds(
        books.statement_lines, books.ledger_entries, books.accounts, rules
    )


def statement_gaps(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find business days missing from each account's statement, so they can be re-requested from the bank."""
    return feeds.statement_gaps(
        Books.from_folder(spark, data_dir).statement_lines, rules
    )


def statement_continuity(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find closing balances that differ from the prior balance plus movements, a sign of missing or corrupt lines."""
    return feeds.statement_continuity(
        Books.from_folder(spark, data_dir).statement_lines, rules
    )
