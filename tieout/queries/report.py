"""Queries for the balance comparison, the account report and the daily overdue indicator."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import comparison, indicator, report, sensitivity
from tieout.plans.publish import publish
from tieout.queries.defaults import DEFAULT_RULES, scheduled_time
from tieout.rules import Rules
from tieout.sources.books import Books
from tieout.sources.schemas import ACCOUNT_REPORT, LABELLED_REPORT, TableSchema
from tieout.sources.versioned import VersionedTable
from tieout.sources.workspace import create_scratch_folder


def _published_report(
    spark: SparkSession, data_dir: str, rules: Rules, schema: TableSchema
) -> DataFrame:
    table = VersionedTable.inside(spark, create_scratch_folder(spark), schema)
    return publish(
        report.account_report(Books.from_folder(spark, data_dir), rules), table
    )


def compare_balances(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare bank and ledger balances per account number and day, including days present on only one side."""
    return comparison.compare_balances(Books.from_folder(spark, data_dir), rules)


def classify_status(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each balance comparison with its status text, three-way status and match flag."""
    comparison_df = compare_balances(spark, data_dir, rules).select(
        "account_number", "day", "difference"
    )
    return comparison.classify_status(comparison_df, rules)


def matched_days(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the comparisons where the bank and ledger balances match within tolerance."""
    return comparison.matched_days(compare_balances(spark, data_dir, rules), rules)


def last_reconciled_date(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the last reconciled date of each account number that has one, with or without a statement."""
    comparison_df = comparison.compare_balances(
        Books.from_folder(spark, data_dir), rules, count_repeats=False
    )
    return comparison.last_reconciled_date(
        comparison.matched_days(comparison_df, rules)
    )


def reconciliation_lag(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the last statement date, last reconciled date and lag between them, including investment accounts."""
    return report.reconciliation_lag(Books.from_folder(spark, data_dir), rules)


def label_lag(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each account number's reconciliation lag with its display label."""
    return report.label_lag(reconciliation_lag(spark, data_dir, rules), rules)


def account_report(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish each account's last reconciled date and its lag behind the last statement date."""
    return _published_report(spark, data_dir, rules, ACCOUNT_REPORT)


def historical_account_report(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the account report, comparing each day's bank balance with the ledger balance as of that day."""
    return report.account_report(
        Books.from_folder(spark, data_dir), replace(rules, ledger_mode="historical")
    )


def parse_lag_label(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish the report with the lag stored only as a label, then parse the label to rebuild the full report."""
    labelled_df = _published_report(spark, data_dir, rules, LABELLED_REPORT)
    return report.parse_lag_label(labelled_df, rules).select(
        *ACCOUNT_REPORT.struct.names
    )


def overdue_accounts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the overdue rows of a published report that stores the lag only as a label."""
    return indicator.overdue_accounts(parse_lag_label(spark, data_dir, rules), rules)


def overdue_indicator(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the overdue count, total count and overdue ratio of the reported account numbers."""
    return indicator.overdue_indicator(
        report.account_report(Books.from_folder(spark, data_dir), rules), rules
    )


def indicator_snapshot(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the indicator snapshot that the scheduled run would write."""
    return indicator.indicator_snapshot(
        overdue_indicator(spark, data_dir, rules), rules, scheduled_time(rules)
    )


def overdue_aging(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the reported accounts and their ledger balances into five aging buckets by lag."""
    return indicator.overdue_aging(Books.from_folder(spark, data_dir), rules)


def tolerance_sweep(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the overdue indicator for 48 combinations of match tolerance and grace days."""
    return sensitivity.tolerance_sweep(Books.from_folder(spark, data_dir), rules)


def ledger_mode_disagreement(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the accounts whose result differs between the current and historical ledger modes."""
    return sensitivity.ledger_mode_disagreement(
        Books.from_folder(spark, data_dir), rules
    )


def matches_without_evidence(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the accounts whose latest match exists only because a missing balance defaults to zero."""
    return sensitivity.matches_without_evidence(
        Books.from_folder(spark, data_dir), rules
    )


def pending_fee_rule_impact(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the accounts whose result would change if the pending fee rule applied to all accounts."""
    return sensitivity.pending_fee_rule_impact(
        Books.from_folder(spark, data_dir), rules
    )
