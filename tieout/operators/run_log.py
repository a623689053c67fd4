"""Log entries and monitoring metrics for the run log shared by all scheduled jobs."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from tieout.functions.dates import days_between, timestamp_ntz_literal, to_microseconds
from tieout.functions.money import safe_ratio
from tieout.functions.text import error_signature
from tieout.operators.skew import with_running_aggregate
from tieout.sources.workspace import materialize

# These status values must match those used by the log's other producers and consumers.
SUCCESS = "Script bem sucedido"
FAILURE = "Script mal sucedido"


def build_log_entry(
    spark: SparkSession,
    job_name: str,
    logged_at: datetime,
    contact: str | None,
    error: str | None = None,
) -> DataFrame:
    """Build the log row for a job attempt, marked as failed if ``error`` is provided."""
    return spark.range(1, numPartitions=1).select(
        lit(f"{logged_at:%Y-%m-%d %H:%M:%S} - {job_name}").alias("run_key"),
        lit(job_name).alias("job_name"),
        lit(logged_at.date()).alias("run_date"),
        timestamp_ntz_literal(logged_at).alias("logged_at"),
        lit(SUCCESS if error is None else FAILURE).alias("status"),
        lit(contact).cast("string").alias("contact"),
        lit(None).cast("string").alias("log_link"),
        lit(error).cast("string").alias("error_message"),
    )


def _is_failure() -> Column:
    return col("status") != SUCCESS


def run_log_health(log_df: DataFrame, today: date) -> DataFrame:
    """Summarize each job's attempts, failures, last success, and days before ``today`` with no successful run."""
    daily_df = (
        log_df.distinct()
        .groupBy("job_name", "run_date")
        .agg(
            count("*").alias("attempts"),
            count_if(_is_failure()).alias("failures"),
            F.max(when(~_is_failure(), col("logged_at"))).alias("succeeded_at"),
        )
    )
    expected_days = greatest(days_between(F.min("run_date"), lit(today)), lit(0))
    successful_days = count(when(col("run_date") < today, col("succeeded_at")))
    return daily_df.groupBy("job_name").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        safe_ratio(F.sum("failures"), F.sum("attempts")).alias("failure_ratio"),
        F.max("succeeded_at").alias("last_success_at"),
        (expected_days - successful_days).alias("missed_days"),
    )


def run_error_signatures(log_df: DataFrame) -> DataFrame:
    """Count failures and affected jobs per error signature, with its first and last occurrence."""
    return (
        log_df.filter(_is_failure())
        .distinct()
        .groupBy(error_signature(col("error_message")).alias("signature"))
        .agg(
            count("*").alias("failures"),
            count_distinct("job_name").alias("jobs"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )


def job_outages(log_df: DataFrame) -> DataFrame:
    """Group each job's consecutive failures into outages with a recovery time. Failures sort first on a tie."""
    events_df = materialize(
        log_df.distinct()
        .groupBy("job_name", "logged_at")
        .agg(
            count_if(_is_failure()).alias("failures"),
            F.max(when(~_is_failure(), col("logged_at"))).alias("succeeded_at"),
        )
        .withColumn("newest_first", -to_microseconds(col("logged_at")))
    )
    return (
        with_running_aggregate(
            events_df,
            ["job_name"],
            "newest_first",
            F.min,
            "succeeded_at",
            "recovered_at",
        )
        .filter("failures > 0")
        .groupBy("job_name", "recovered_at")
        .agg(
            F.min("logged_at").alias("started_at"), F.sum("failures").alias("failures")
        )
        .select("job_name", "started_at", "failures", "recovered_at")
    )
