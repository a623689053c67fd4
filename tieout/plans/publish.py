"""Publish results for dashboards and other downstream consumers."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.differences import daily_differences
from tieout.operators.indicator import indicator_snapshot, overdue_indicator
from tieout.operators.report import account_report
from tieout.rules import Rules
from tieout.session import run_concurrently
from tieout.sources.books import Books
from tieout.sources.schemas import ACCOUNT_REPORT, DAILY_DIFFERENCES, INDICATOR_HISTORY
from tieout.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


def publish(df: DataFrame, table: VersionedTable) -> DataFrame:
    """Atomically overwrite the table with ``df``, log the row count, and return the rows read back from the table."""
    table.replace(df)
    published = table.read()
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %d rows", table.schema.name, published.count())
    return published


def publish_dashboard(
    spark: SparkSession,
    books: Books,
    folder: str,
    database: str,
    rules: Rules,
    executed_at: datetime,
) -> None:
    """Refresh the three dashboard tables, stored in ``folder`` and registered in ``database``, for the as-of date.

    ``account_report`` and ``daily_differences`` are overwritten, and that day's row is upserted into
    ``indicator_history``. Publishing is idempotent.
    """
    report, differences, history = (
        VersionedTable.inside(spark, folder, schema, database)
        for schema in (ACCOUNT_REPORT, DAILY_DIFFERENCES, INDICATOR_HISTORY)
    )
    outputs = [
        (account_report(books, rules), report),
        (daily_differences(books, rules), differences),
    ]
    published_report, _ = run_concurrently(
        spark, lambda output: publish(*output), outputs
    )
    history.upsert(
        indicator_snapshot(
            overdue_indicator(published_report, rules), rules, executed_at
        )
    )
