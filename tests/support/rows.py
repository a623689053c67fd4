"""Factories for source table rows. An integer passed as a timestamp is interpreted as a day in January 2026."""

from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tieout import Books, Rules
from tieout.operators.run_log import FAILURE, SUCCESS
from tieout.sources.schemas import SOURCE_SCHEMAS, TableSchema

RULES = Rules(as_of=date(2026, 1, 10))

TimestampLike = int | datetime | None
Money = int | str | Decimal | None

_entry_ids = count(5_000_000_000)


def jan(day: int) -> date:
    return date(2026, 1, day)


def at(timestamp: TimestampLike) -> datetime | None:
    return datetime(2026, 1, timestamp) if isinstance(timestamp, int) else timestamp


def money(amount: Money) -> Decimal | None:
    return None if amount is None else Decimal(amount)


def ledger_entry(
    account_id: int | None,
    posted: TimestampLike,
    direction: int | None,
    amount: Money,
    recorded: TimestampLike = None,
) -> tuple:
    return (
        next(_entry_ids),
        account_id,
        at(posted),
        direction,
        money(amount),
        at(recorded),
    )


def line(
    account_id: int | None,
    posted: TimestampLike,
    line_type: str | None,
    amount: Money,
    loaded: TimestampLike = None,
) -> tuple:
    return account_id, at(posted), line_type, money(amount), at(loaded)


def balance(
    account_id: int, posted: TimestampLike, amount: Money, loaded: TimestampLike = None
) -> tuple:
    return line(account_id, posted, RULES.balance_label, amount, loaded)


def fee(
    account_id: int, posted: TimestampLike, amount: Money, loaded: TimestampLike = None
) -> tuple:
    return line(account_id, posted, RULES.fee_label, amount, loaded)


def bank_transaction(
    account_id: int, posted: TimestampLike, amount: Money, loaded: TimestampLike = None
) -> tuple:
    return line(account_id, posted, "Crédito", amount, loaded)


def manual(
    account_id: int | None,
    posted: TimestampLike,
    amount: Money,
    loaded: TimestampLike = None,
) -> tuple:
    return account_id, at(posted), money(amount), at(loaded)


def run_log_entry(
    job: str, timestamp: TimestampLike, succeeded: bool, error: str | None = None
) -> tuple:
    logged_at = at(timestamp)
    return (
        f"{logged_at:%F %T} - {job}",
        job,
        logged_at.date(),
        logged_at,
        SUCCESS if succeeded else FAILURE,
        None,
        None,
        error,
    )


def _to_arrow_table(schema: TableSchema, rows: list[tuple]) -> pa.Table:
    records = [dict(zip(schema.struct.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.struct))


def create_df(spark: SparkSession, schema: TableSchema, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema.struct)


def create_books(spark: SparkSession, **tables: list[tuple]) -> Books:
    """Create a `Books` instance from the given rows. Omitted tables are empty."""
    return Books(lambda schema: create_df(spark, schema, tables.get(schema.name, [])))


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Append one Parquet file to each source table in `folder`. Omitted tables get an empty file."""
    for schema in SOURCE_SCHEMAS:
        table_dir = folder / f"{schema.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(schema, tables.get(schema.name, [])),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)
