"""Data quality checks on the source tables: row-level validation and table-level control totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnull, lit, when

from tieout.functions.money import AMOUNT_TYPE, zero_if_null, total

OK = "ok"
# The only direction codes expected from the accounting system: credit and debit.
_VALID_DIRECTIONS = (1, -1)


def with_verdict(
    df: DataFrame, accounts: DataFrame, date_column: str, amount_column: str
) -> DataFrame:
    """Add a ``verdict`` column with the first check the row fails, or ``ok`` if it passes them all."""
    account_lookup = accounts.select(
        "account_id", expr("(rtrim(account_number) != '') IS TRUE").alias("has_number")
    )
    verdict = (
        when(isnull("account_id"), "no_account")
        .when(isnull("has_number"), "unknown_account")
        .when(~col("has_number"), "no_number")
        .when(isnull(date_column), "no_date")
        .when(isnull(amount_column), "no_amount")
    )
    if "direction" in df.columns:
        verdict = verdict.when(
            isnull("direction") | ~col("direction").isin(*_VALID_DIRECTIONS),
            "odd_direction",
        )
    return df.join(account_lookup, "account_id", "left").select(
        *df.columns, verdict.otherwise(OK).alias("verdict")
    )


def count_verdicts(validated: DataFrame) -> DataFrame:
    """Count rows and distinct account IDs per ``source`` and ``verdict``."""
    return validated.groupBy("source", "verdict").agg(
        count("*").alias("row_count"), count_distinct("account_id").alias("account_ids")
    )


def control_totals(
    df: DataFrame,
    source: str,
    date_column: str | None = None,
    amount_column: str | None = None,
) -> DataFrame:
    """Return one row of control totals that any accurate copy of the table must reproduce."""
    day = (col(date_column) if date_column else lit(None)).cast("date")
    amount = col(amount_column) if amount_column else lit(None).cast(AMOUNT_TYPE)
    account_totals = df.groupBy("account_id").agg(
        count("*").alias("rows"),
        F.min(day).alias("first"),
        F.max(day).alias("last"),
        F.sum(amount).alias("money"),
    )
    return account_totals.agg(
        lit(source).alias("source"),
        zero_if_null(F.sum("rows")).alias("row_count"),
        count("account_id").alias("account_ids"),
        F.min("first").alias("first_day"),
        F.max("last").alias("last_day"),
        total("money").alias("money_total"),
    )
