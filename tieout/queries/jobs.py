"""Queries that run batch jobs against scratch tables and return their output, plus job monitoring queries."""

from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tieout.functions.money import zero_if_null
from tieout.operators import point_in_time, run_log
from tieout.operators.indicator import is_overdue
from tieout.plans import intake
from tieout.plans.backfill import backfill_history
from tieout.plans.daily_run import RunTargets
from tieout.plans.daily_run import run_reconciliation as run_job
from tieout.plans.ledger_close import ClosableLedger
from tieout.plans.publish import publish_dashboard
from tieout.queries.defaults import (
    CONTACT,
    DEFAULT_RULES,
    scheduled_time,
    scratch_database,
)
from tieout.queries.report import indicator_snapshot
from tieout.rules import Rules
from tieout.sources.books import Books
from tieout.sources.external import ExternalTable
from tieout.sources.schemas import (
    ACCOUNT_REPORT,
    DAILY_DIFFERENCES,
    INDICATOR_HISTORY,
    RUN_LOG,
)
from tieout.sources.workspace import materialize, create_scratch_folder

_RERUN_DELAY = timedelta(minutes=15)


def _scratch_targets(spark: SparkSession) -> RunTargets:
    return RunTargets.inside(spark, create_scratch_folder(spark), CONTACT)


def _history_with_rerun(
    spark: SparkSession, data_dir: str, rules: Rules, rerun: Rules, replace_day: bool
) -> DataFrame:
    books = Books.from_folder(spark, data_dir)
    targets = _scratch_targets(spark)

    def run(run_rules: Rules, delay: timedelta = timedelta(0)) -> None:
        executed_at = scheduled_time(run_rules) + delay
        run_job(
            spark,
            books,
            targets,
            run_rules,
            replace_day=replace_day,
            clock=lambda: executed_at,
        )

    run(replace(rules, as_of=rules.as_of - timedelta(days=1)))
    run(rules)
    run(rerun, _RERUN_DELAY)
    return targets.history.read()


def read_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the five source tables against their declared schemas and return their control totals."""
    return intake.source_totals(Books.from_folder(spark, data_dir))


def source_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five source tables to a scratch folder and return the extract's control totals."""
    folder = create_scratch_folder(spark)
    return intake.extract_sources(
        spark,
        Books.from_folder(spark, data_dir),
        folder,
        scratch_database(spark, folder),
    )


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid source rows and return row counts by source and validation result."""
    return intake.validate_sources(
        spark, Books.from_folder(spark, data_dir), create_scratch_folder(spark)
    )


def append_snapshot(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Append the indicator snapshot to a Parquet table that simulates an external warehouse, and read it back."""
    warehouse = ExternalTable(
        f"{create_scratch_folder(spark)}/{INDICATOR_HISTORY.name}"
    )
    warehouse.append(indicator_snapshot(spark, data_dir, rules))
    return warehouse.read(spark, INDICATOR_HISTORY)


def run_reconciliation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the daily job with an empty run log, and return the log records it writes."""
    targets = _scratch_targets(spark)
    run_job(
        spark,
        Books.from_folder(spark, data_dir),
        targets,
        rules,
        clock=lambda: scheduled_time(rules),
    )
    return targets.run_log.read(spark, RUN_LOG)


def daily_reconciliation_run(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the daily job with an empty history and a copy of the run log, and return the stored indicator."""
    targets = _scratch_targets(spark)
    targets.run_log.append(Books.from_folder(spark, data_dir).run_log)
    run_job(
        spark,
        Books.from_folder(spark, data_dir),
        targets,
        rules,
        clock=lambda: scheduled_time(rules),
    )
    return targets.history.read()


def indicator_history_append(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the history after two daily runs and a rerun, each of which appends a row."""
    return _history_with_rerun(spark, data_dir, rules, rules, replace_day=False)


def indicator_history_replace_day(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the history after two daily runs and a rerun that overwrites its day using a symmetric match tolerance."""
    return _history_with_rerun(
        spark,
        data_dir,
        rules,
        replace(rules, match_low=-rules.match_high),
        replace_day=True,
    )


def indicator_backfill(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backfill the indicator for each day since the cutoff, using only the rows that had arrived by that day."""
    history = _scratch_targets(spark).history
    backfill_history(
        Books.from_folder(spark, data_dir), history, rules, scheduled_time(rules)
    )
    return history.read().drop("executed_at")


def dashboard_publish(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish the dashboard for a week earlier and for the as-of date, summarizing the catalog tables after each."""
    books = Books.from_folder(spark, data_dir)
    folder = create_scratch_folder(spark)
    database = scratch_database(spark, folder)
    prior_date = max(rules.as_of - timedelta(days=7), rules.cutoff)
    table_specs = {
        "report": (
            ACCOUNT_REPORT,
            count_if(is_overdue(rules.grace_days)),
            "last_reconciled_date",
        ),
        "differences": (DAILY_DIFFERENCES, count_if(~col("matched")), "day"),
        "history": (
            INDICATOR_HISTORY,
            zero_if_null(F.sum("overdue_accounts")),
            "reference_date",
        ),
    }

    def summarize_table(name: str) -> DataFrame:
        schema, flagged_count, date_col = table_specs[name]
        table = spark.table(f"{database}.{schema.name}")
        return table.agg(
            lit(name).alias("table_name"),
            lit(sorted(table.columns)).alias("column_names"),
            count("*").alias("row_count"),
            flagged_count.alias("flagged"),
            F.max(date_col).alias("last_day"),
        )

    def publish_snapshot(run_books: Books, run_rules: Rules) -> DataFrame:
        publish_dashboard(
            spark, run_books, folder, database, run_rules, scheduled_time(run_rules)
        )
        summary = reduce(DataFrame.union, map(summarize_table, table_specs))
        return materialize(
            summary.select(lit(run_rules.as_of).alias("reference_date"), "*")
        )

    prior = publish_snapshot(
        point_in_time.filter_books_as_of(books, prior_date),
        replace(rules, as_of=prior_date),
    )
    return prior.union(publish_snapshot(books, rules))


def ledger_archive(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Close a copy of the ledger twice, up to the cutoff, and return live entries and carried-forward balances."""
    ledger = ClosableLedger(spark, create_scratch_folder(spark))
    ledger.add(Books.from_folder(spark, data_dir).ledger_entries, batch="all")
    for close_date in (rules.active_since, rules.cutoff):
        ledger.close(close_date, rules)
    return ledger.live()


def overdue_changes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the accounts whose overdue status changed on each day, to explain changes in the indicator."""
    return point_in_time.overdue_changes(Books.from_folder(spark, data_dir), rules)


def run_log_health(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize failures, the last successful run and missed days for each scheduled job."""
    return run_log.run_log_health(
        Books.from_folder(spark, data_dir).run_log, rules.as_of
    )


def run_error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group run log failures by error signature and count the jobs affected by each."""
    return run_log.run_error_signatures(Books.from_folder(spark, data_dir).run_log)
