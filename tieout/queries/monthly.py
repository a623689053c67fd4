"""Queries for the month-end close."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import monthly
from tieout.operators.accounts import active_accounts
from tieout.queries.defaults import DEFAULT_RULES
from tieout.rules import Rules
from tieout.sources.books import Books


def _bank_totals(books: Books, rules: Rules, normalize_keys: bool) -> DataFrame:
    active_df = active_accounts(books.ledger_entries, books.accounts, rules)
    return monthly.monthly_bank_totals(
        books.monthly_balances, books.accounts, active_df, rules, normalize_keys
    )


def monthly_bank_totals(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum the stored monthly bank balances per active account number. Hyphenated numbers are excluded."""
    return _bank_totals(Books.from_folder(spark, data_dir), rules, normalize_keys=False)


def monthly_bank_totals_normalized(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum the stored monthly bank balances per active account number, stripping hyphens from the keys."""
    return _bank_totals(Books.from_folder(spark, data_dir), rules, normalize_keys=True)


def monthly_ledger_rollforward(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the opening balance, credits, debits and closing balance per account ID and month."""
    return monthly.ledger_rollforward(
        Books.from_folder(spark, data_dir).ledger_entries, rules
    )


def month_end_reconciliation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each stored monthly bank balance with the month-end ledger balance."""
    books = Books.from_folder(spark, data_dir)
    return monthly.month_end_reconciliation(
        books.monthly_balances, books.ledger_entries, rules
    )


def backdated_restatements(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the change in each month's closing balance caused by entries recorded after month end."""
    return monthly.backdated_restatements(
        Books.from_folder(spark, data_dir).ledger_entries, rules
    )
