"""The daily job: reconcile, write the indicator, and record the attempt in the run log."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tieout.functions.dates import timestamp_ntz_literal
from tieout.operators.indicator import indicator_snapshot, overdue_indicator
from tieout.operators.report import account_report
from tieout.operators.run_log import SUCCESS, build_log_entry
from tieout.plans.publish import publish
from tieout.rules import Rules
from tieout.sources import schemas
from tieout.sources.books import Books, get_parquet_sources
from tieout.sources.external import ExternalTable
from tieout.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunTargets:
    """Output tables and job metadata for a run.

    Attributes:
        history: Receives one indicator row per run.
        run_log: Receives one row per attempt.
        report: Optional table that is overwritten with the account report on every run.
        job_name: Job name recorded in the run log.
        contact: Job owner recorded in the run log.
    """

    history: VersionedTable | ExternalTable
    run_log: ExternalTable
    report: VersionedTable | None = None
    job_name: str = "daily_reconciliation"
    contact: str | None = None

    @classmethod
    def inside(
        cls,
        spark: SparkSession,
        folder: str,
        contact: str | None = None,
        database: str | None = None,
    ) -> Self:
        """Create targets under one folder. The run log is plain Parquet so it can be monitored like any source."""
        return cls(
            history=VersionedTable.inside(
                spark, folder, schemas.INDICATOR_HISTORY, database
            ),
            run_log=get_parquet_sources(folder)[schemas.RUN_LOG.name],
            contact=contact,
        )


def run_reconciliation(
    spark: SparkSession,
    sources: Books,
    targets: RunTargets,
    rules: Rules,
    *,
    replace_day: bool = False,
    clock: Callable[[], datetime] = datetime.now,
) -> None:
    """Run the job once, as of ``rules.as_of``.

    The indicator is appended to the history, or overwrites that day's existing rows if ``replace_day`` is
    set. Errors at any stage, including opening the sources, are logged and re-raised.
    If an attempt wrote its indicator but failed to log success, a retry does not add a duplicate row.
    """
    try:
        if replace_day and not isinstance(targets.history, VersionedTable):
            raise ValueError(
                "replace_day needs a versioned history table; external tables only take appends"
            )
        report = account_report(sources, rules)
        if targets.report is not None:
            report = publish(report, targets.report)
        snapshot = indicator_snapshot(overdue_indicator(report, rules), rules, clock())
        if replace_day:
            targets.history.upsert(snapshot)
        else:
            _append_idempotently(spark, targets, snapshot, rules.as_of)
        targets.run_log.append(
            build_log_entry(spark, targets.job_name, clock(), targets.contact)
        )
    except Exception as error:
        _log_failure(spark, targets, clock(), error)
        raise
    logger.info("stored the indicator for %s", rules.as_of)


def _append_idempotently(
    spark: SparkSession, targets: RunTargets, snapshot: DataFrame, reference_date: date
) -> None:
    """Append the snapshot, unless no success has been logged since the latest row for that date was written.

    In that case the snapshot replaces the row. External tables are append-only, so they keep the existing row instead.
    """
    history = targets.history
    is_versioned = isinstance(targets.history, VersionedTable)
    existing = (
        history.read()
        if is_versioned
        else history.read_or_empty(spark, schemas.INDICATOR_HISTORY)
    )
    matches_date = col("reference_date") == reference_date
    last_executed_at = (
        existing.filter(matches_date).agg(F.max("executed_at")).first()[0]
    )
    if last_executed_at is None or _succeeded_since(spark, targets, last_executed_at):
        history.append(snapshot)
    elif is_versioned:
        history.replace(
            existing.filter(
                ~(
                    matches_date
                    & (col("executed_at") == timestamp_ntz_literal(last_executed_at))
                )
            ).union(snapshot)
        )


def _succeeded_since(spark: SparkSession, targets: RunTargets, since: datetime) -> bool:
    attempts = targets.run_log.read_or_empty(spark, schemas.RUN_LOG).filter(
        col("job_name") == targets.job_name
    )
    return not attempts.filter(
        (col("status") == SUCCESS) & (col("logged_at") >= timestamp_ntz_literal(since))
    ).isEmpty()


def _log_failure(
    spark: SparkSession, targets: RunTargets, logged_at: datetime, error: Exception
) -> None:
    """Record a failure in the run log without letting a logging error mask the original exception."""
    message = str(error) or type(error).__name__
    try:
        targets.run_log.append(
            build_log_entry(
                spark, targets.job_name, logged_at, targets.contact, message
            )
        )
    except Exception as log_error:
        error.add_note(f"This failure could not be written to the run log: {log_error}")
