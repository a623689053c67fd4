"""Declared schemas of the source tables and of the tables the jobs maintain."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(38, 2)
BIGINT = LongType()
DATE = DateType()
BOOLEAN = BooleanType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()

BUCKETS_SETTING = "spark.tieout.buckets"
_DEFAULT_BUCKETS, MAX_BUCKETS = 16, 2**20


@dataclass(frozen=True)
class TableSchema:
    """A table's name, columns, keys and partitioning.

    Attributes:
        name: The table name, as shown in errors and summaries.
        struct: The Spark schema. All columns are nullable.
        keys: The columns that uniquely identify a row, for tables that support upserts.
        optional: Columns that the daily job does not need and that a source may declare as missing.
        partition: SQL expression for a row's integer partition ID in a versioned table.
    """

    name: str
    struct: StructType
    keys: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    partition: str = ""

    def partition_sql(self, spark: SparkSession) -> str:
        """Format ``partition`` with the session's bucket count. Existing tables keep their original count."""
        num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(_DEFAULT_BUCKETS)))
        return self.partition.format(buckets=min(num_buckets, MAX_BUCKETS))


def partition_by_days(column: str, days: int = 1) -> str:
    """Return SQL that partitions by ``days``-day ranges of :func:`day_number`. Null dates get the lowest ID."""
    return f"coalesce(floor(unix_date(date({column})) / {days}), {-(2**31)})"


def partition_by_hash(column: str) -> str:
    """Return a SQL template that hash-partitions by the column."""
    return f"pmod(xxhash64({column}), {{buckets}})"


def day_number(day: date) -> int:
    """Return the number of days since the Unix epoch."""
    return (day - date(1970, 1, 1)).days


def columns(**types: DataType) -> StructType:
    """Build a struct of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


ACCOUNTS = TableSchema(
    "accounts", columns(account_id=BIGINT, account_number=STRING, account_name=STRING)
)

LEDGER_ENTRIES = TableSchema(
    "ledger_entries",
    columns(
        entry_id=BIGINT,
        account_id=BIGINT,
        posted_at=TIMESTAMP_NTZ,
        direction=IntegerType(),
        amount=AMOUNT_TYPE,
        recorded_at=TIMESTAMP_NTZ,
    ),
    optional=("entry_id", "recorded_at"),
)

STATEMENT_LINES = TableSchema(
    "statement_lines",
    columns(
        account_id=BIGINT,
        posted_at=TIMESTAMP_NTZ,
        line_type=STRING,
        amount=AMOUNT_TYPE,
        loaded_at=TIMESTAMP_NTZ,
    ),
    optional=("loaded_at",),
)

MANUAL_BALANCES = TableSchema(
    "manual_balances",
    columns(
        account_id=BIGINT,
        posted_at=TIMESTAMP_NTZ,
        balance=AMOUNT_TYPE,
        loaded_at=TIMESTAMP_NTZ,
    ),
    optional=("loaded_at",),
)

MONTHLY_BALANCES = TableSchema(
    "monthly_balances",
    columns(account_id=BIGINT, period=DATE, bank_balance=AMOUNT_TYPE),
)

RUN_LOG = TableSchema(
    "run_log",
    columns(
        run_key=STRING,
        job_name=STRING,
        run_date=DATE,
        logged_at=TIMESTAMP_NTZ,
        status=STRING,
        contact=STRING,
        log_link=STRING,
        error_message=STRING,
    ),
)

SOURCE_SCHEMAS = (
    ACCOUNTS,
    LEDGER_ENTRIES,
    STATEMENT_LINES,
    MANUAL_BALANCES,
    MONTHLY_BALANCES,
    RUN_LOG,
)

# The ingestion timestamp column of each feed.
ARRIVAL_COLUMNS = {
    LEDGER_ENTRIES.name: "recorded_at",
    STATEMENT_LINES.name: "loaded_at",
    MANUAL_BALANCES.name: "loaded_at",
    RUN_LOG.name: "logged_at",
}

# Tables with monetary values, as (schema, date column, amount column).
MONETARY_TABLES = (
    (LEDGER_ENTRIES, "posted_at", "amount"),
    (STATEMENT_LINES, "posted_at", "amount"),
    (MANUAL_BALANCES, "posted_at", "balance"),
    (MONTHLY_BALANCES, "period", "bank_balance"),
)

INDICATOR_HISTORY = TableSchema(
    "indicator_history",
    columns(
        reference_date=DATE,
        overdue_accounts=BIGINT,
        total_accounts=BIGINT,
        overdue_ratio=DoubleType(),
        executed_at=TIMESTAMP_NTZ,
    ),
    keys=("reference_date",),
)

ACCOUNT_REPORT = TableSchema(
    "account_report",
    columns(
        account_number=STRING,
        account_name=STRING,
        last_reconciled_date=DATE,
        lag_days=BIGINT,
        never_reconciled=BOOLEAN,
        lag_label=STRING,
    ),
    keys=("account_number", "account_name"),
)

LABELLED_REPORT = TableSchema(
    "labelled_report",
    columns(
        account_number=STRING,
        account_name=STRING,
        last_reconciled_date=DATE,
        lag_label=STRING,
    ),
)

DAILY_DIFFERENCES = TableSchema(
    "daily_differences",
    columns(
        account_number=STRING,
        day=DATE,
        ledger_balance=TOTAL_TYPE,
        bank_balance=AMOUNT_TYPE,
        difference=TOTAL_TYPE,
        matched=BOOLEAN,
    ),
    keys=("account_number", "day"),
)

DAILY_BALANCES = TableSchema(
    "daily_balances",
    columns(
        account_id=BIGINT,
        account_number=STRING,
        day=DATE,
        net_movement=TOTAL_TYPE,
        balance=TOTAL_TYPE,
    ),
    keys=("account_id", "day"),
    partition=f"{partition_by_days('day', 91)} * {MAX_BUCKETS} + {partition_by_hash('account_id')}",
)
