"""Queries that match ledger entries to bank statement transactions."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import matching, splits
from tieout.queries.defaults import DEFAULT_RULES
from tieout.rules import Rules
from tieout.sources.books import Books


def match_lines_same_day(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count ledger entries, bank transactions and matched pairs per account, day and amount."""
    ledger_df, bank_df = matching.get_ledger_and_bank_items(
        Books.from_folder(spark, data_dir), rules
    )
    return matching.match_same_day(matching.count_items(ledger_df, bank_df))


def match_lines_in_rounds(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each ledger entry with its bank clearing date, matching the nearest dates first."""
    ledger_df, bank_df = matching.get_ledger_and_bank_items(
        Books.from_folder(spark, data_dir), rules
    )
    matches_df = matching.match_nearest_first(
        ledger_df.drop("posted_at"), bank_df, rules
    )
    return matches_df.select("entry_id", "account_number", "day", "amount", "bank_day")


def match_split_payments(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find unmatched ledger entries that sum to a single unmatched bank transaction."""
    ledger_df, bank_df = matching.get_ledger_and_bank_items(
        Books.from_folder(spark, data_dir), rules
    )
    return splits.match_split_payments(
        *matching.get_unmatched_items(ledger_df, bank_df, rules), rules
    )


def open_items(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return uncleared ledger entries and unbooked bank transactions, with their age."""
    ledger_df, bank_df = matching.get_ledger_and_bank_items(
        Books.from_folder(spark, data_dir), rules
    )
    return matching.open_items(matching.count_items(ledger_df, bank_df), rules)
