"""Queries based on approximate aggregations or machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.dates import last_month_end
from tieout.models.break_risk import backtest_breaks
from tieout.models.outflow import backtest_outflows
from tieout.models.segments import reconciliation_profiles, segment_accounts
from tieout.models.suggestions import suggest_matches
from tieout.operators import sketches
from tieout.operators.differences import daily_differences
from tieout.operators.matching import get_ledger_and_bank_items
from tieout.queries.defaults import DEFAULT_RULES
from tieout.rules import Rules
from tieout.sources.books import Books


def approx_active_accounts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the number of active accounts in each trailing 30-day window, for workload planning."""
    return sketches.approx_active_accounts(
        Books.from_folder(spark, data_dir).ledger_entries, rules
    )


def approx_difference_quantiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate daily quantiles of unreconciled differences, to distinguish cent-level noise from real breaks."""
    return sketches.approx_difference_quantiles(
        daily_differences(Books.from_folder(spark, data_dir), rules)
    )


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delays by source and month, to tune the grace period and job schedule."""
    return sketches.approx_arrival_delays(Books.from_folder(spark, data_dir))


def approx_frequent_line_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent statement line types, to detect new or misspelled balance labels."""
    return sketches.frequent_line_types(
        Books.from_folder(spark, data_dir).statement_lines
    )


def break_risk_model(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each account's risk of being unmatched on the as-of date, as predicted a week earlier."""
    return backtest_breaks(
        daily_differences(Books.from_folder(spark, data_dir), rules), rules.as_of
    ).predictions


def outflow_forecast(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return last month's actual outflows per account alongside the forecast made before the month began."""
    entries = Books.from_folder(spark, data_dir).ledger_entries
    return backtest_outflows(entries, last_month_end(rules.as_of), rules).predictions


def account_segments(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster accounts into five segments, from stable to persistently unreconciled, to tailor their review."""
    differences = daily_differences(Books.from_folder(spark, data_dir), rules)
    return segment_accounts(reconciliation_profiles(differences, rules))


def match_suggestion_model(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Suggest likely bank matches for unmatched ledger entries with a wrong date, sign, digit or account."""
    return suggest_matches(
        *get_ledger_and_bank_items(Books.from_folder(spark, data_dir), rules), rules
    )
