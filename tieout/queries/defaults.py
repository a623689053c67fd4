"""Default settings and shared helpers for the built-in queries."""

import uuid
from datetime import date, datetime, time

from pyspark.sql import SparkSession

from tieout.rules import Rules

DEFAULT_RULES = Rules(as_of=date(2026, 3, 12))
CONTACT = "reconciliation@finance.invalid"


def scratch_database(spark: SparkSession, folder: str) -> str:
    """Create a catalog database in a scratch folder to isolate queries from deployed tables, and return its name."""
    name = f"tieout_scratch_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION {{folder}}", folder=folder)
    return name


def scheduled_time(rules: Rules) -> datetime:
    """Return the daily job's scheduled time: 23:30 on the as-of date, after the bank feed has arrived."""
    return datetime.combine(rules.as_of, time(23, 30))
