"""Queries that replay the source tables through a streaming job and return its output table.

The history is split into three batches by arrival time: before last month, last month, and this month. The
job is stopped after each batch and resumed from its checkpoint for the next.
"""

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.dates import last_month_end
from tieout.queries.defaults import DEFAULT_RULES
from tieout.rules import Rules
from tieout.sources.books import Books
from tieout.sources.workspace import create_scratch_folder
from tieout.streaming.replay import replay


def _replay_job(
    spark: SparkSession, data_dir: str, job: str, rules: Rules
) -> DataFrame:
    split_dates = [
        last_month_end(rules.as_of).replace(day=1),
        rules.as_of.replace(day=1),
    ]
    return replay(
        spark,
        Books.from_folder(spark, data_dir),
        job,
        split_dates,
        create_scratch_folder(spark),
        rules,
    )


def stream_statement_ingest(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate statement lines, regardless of how often or how late they are delivered."""
    return _replay_job(spark, data_dir, "statement_lines", rules).drop("day")


def stream_daily_net_movement(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate each account's daily net movement, updating past days as backdated entries arrive."""
    return _replay_job(spark, data_dir, "daily_net_movement", rules)


def stream_current_balance(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Update each account number's consolidated ledger balance as entries arrive."""
    return _replay_job(spark, data_dir, "current_balance", rules)


def stream_latest_bank_balance(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Track each account's latest bank balance across the statement and manual feeds."""
    return _replay_job(spark, data_dir, "latest_bank_balance", rules)


def stream_account_report(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Update the account report as ledger entries, statement lines and manual balances arrive."""
    return _replay_job(spark, data_dir, "account_report", rules)


def stream_uncleared_entries(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Track ledger entries with no matching bank transaction within three days, updating from both streams."""
    return _replay_job(spark, data_dir, "uncleared_entries", rules)


def stream_job_outages(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Track each job's consecutive failures and recovery times from the run log."""
    return _replay_job(spark, data_dir, "job_outages", rules)
