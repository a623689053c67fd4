"""Queries that track the daily difference between each account's bank and ledger balances."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import differences, matching
from tieout.plans.publish import publish
from tieout.queries.defaults import DEFAULT_RULES, scratch_database
from tieout.rules import Rules
from tieout.sources.books import Books
from tieout.sources.schemas import DAILY_DIFFERENCES
from tieout.sources.versioned import VersionedTable
from tieout.sources.workspace import create_scratch_folder


def daily_differences(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish one reconciliation result per account and day with a reported bank balance, for dashboards."""
    folder = create_scratch_folder(spark)
    table = VersionedTable.inside(
        spark, folder, DAILY_DIFFERENCES, scratch_database(spark, folder)
    )
    return publish(
        differences.daily_differences(Books.from_folder(spark, data_dir), rules), table
    )


def break_episodes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each account's reconciliation breaks with their start date, largest difference and resolution date."""
    return differences.break_episodes(
        differences.daily_differences(Books.from_folder(spark, data_dir), rules)
    )


def top_differences_per_day(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ten largest unreconciled differences per day for review."""
    daily_diffs = differences.daily_differences(
        Books.from_folder(spark, data_dir), rules
    )
    return differences.top_differences_per_day(daily_diffs)


def difference_causes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each jump in an account's difference by the single error that would explain it."""
    books = Books.from_folder(spark, data_dir)
    jumps = differences.difference_jumps(
        differences.daily_differences(books, rules), rules
    )
    ledger_items = matching.ledger_items(books.ledger_entries, books.accounts, rules)
    bank_items = matching.bank_movements(books.statement_lines, books.accounts, rules)
    return differences.difference_causes(jumps, ledger_items, bank_items)


def offsetting_differences(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find pairs of accounts whose differences change by equal and opposite amounts on the same day."""
    daily_diffs = differences.daily_differences(
        Books.from_folder(spark, data_dir), rules
    )
    return differences.offsetting_differences(
        differences.difference_jumps(daily_diffs, rules)
    )


def reconciliation_bridge(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build each account's reconciliation statement, bridging the ledger and bank balances with open items."""
    books = Books.from_folder(spark, data_dir)
    open_items = matching.open_items(
        matching.count_items(*matching.get_ledger_and_bank_items(books, rules)), rules
    )
    return differences.reconciliation_bridge(
        differences.daily_differences(books, rules), open_items
    )
