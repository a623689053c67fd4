"""Source ingestion: copy the source tables to a landing folder and quarantine invalid rows."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tieout.operators.validation import OK, control_totals, count_verdicts, with_verdict
from tieout.session import run_concurrently
from tieout.sources.books import Books
from tieout.sources.schemas import (
    ACCOUNTS,
    MONETARY_TABLES,
    STRING,
    TableSchema,
    columns,
)
from tieout.sources.versioned import VersionedTable

_SOURCE_TABLES = ((ACCOUNTS, None, None), *MONETARY_TABLES)
_ACCEPTED, _QUARANTINE = 0, 1


def source_totals(books: Books) -> DataFrame:
    """Return one row of control totals for each of the five source tables."""
    totals = [
        control_totals(books.table(schema), schema.name, date_column, amount_column)
        for schema, date_column, amount_column in _SOURCE_TABLES
    ]
    return reduce(DataFrame.unionByName, totals)


def read_landed_books(spark: SparkSession, landing_folder: str) -> Books:
    """Return the tables from the latest extract in a landing folder."""

    def open_table(schema: TableSchema) -> DataFrame:
        table = _landed_table(spark, landing_folder, schema)
        if not table.exists():
            raise LookupError(
                f"{schema.name} has not been extracted to {landing_folder}"
            )
        return table.read()

    return Books(open_table)


def extract_sources(
    spark: SparkSession, books: Books, landing_folder: str, database: str | None = None
) -> DataFrame:
    """Copy the five source tables unchanged, overwriting any earlier extract, and return the copies' control totals.

    All sources are opened before anything is written, so a schema error leaves the previous extract intact. If
    ``database`` is given, the current copies are registered there as ``landed_<name>``.
    """
    source_by_target = {
        _landed_table(spark, landing_folder, schema, database): books.table(schema)
        for schema, _, _ in _SOURCE_TABLES
    }
    run_concurrently(
        spark,
        lambda table: table.replace(source_by_target[table]),
        list(source_by_target),
    )
    return source_totals(read_landed_books(spark, landing_folder))


def validate_sources(spark: SparkSession, books: Books, folder: str) -> DataFrame:
    """Validate and write each monetary table, and return counts of the written rows per source and verdict.

    Each source is read once and written in a single load, with separate partitions for valid and invalid rows.
    """
    validated = {
        schema: with_verdict(books.table(schema), books.accounts, *required_columns)
        for schema, *required_columns in MONETARY_TABLES
    }

    def write_validated(schema: TableSchema) -> DataFrame:
        table = _validated_table(spark, folder, schema)
        table.replace(validated[schema])
        return table.read().select(
            lit(schema.name).alias("source"), "verdict", "account_id"
        )

    return count_verdicts(
        reduce(
            DataFrame.unionByName,
            run_concurrently(spark, write_validated, list(validated)),
        )
    )


def read_accepted_rows(
    spark: SparkSession, folder: str, schema: TableSchema
) -> DataFrame:
    """Read a source's valid rows from the latest :func:`validate_sources` output in ``folder``."""
    return _validated_table(spark, folder, schema).read([_ACCEPTED]).drop("verdict")


def read_quarantined_rows(
    spark: SparkSession, folder: str, schema: TableSchema
) -> DataFrame:
    """Read a source's invalid rows, with the failure reason in ``verdict``."""
    return _validated_table(spark, folder, schema).read([_QUARANTINE])


def _landed_table(
    spark: SparkSession, folder: str, schema: TableSchema, database: str | None = None
) -> VersionedTable:
    return VersionedTable(
        spark,
        f"{folder}/{schema.name}",
        replace(schema, name=f"landed_{schema.name}"),
        database,
    )


def _validated_table(
    spark: SparkSession, folder: str, schema: TableSchema
) -> VersionedTable:
    struct = StructType([*schema.struct, *columns(verdict=STRING)])
    partition_expr = f"if(verdict = '{OK}', {_ACCEPTED}, {_QUARANTINE})"
    return VersionedTable.inside(
        spark, folder, TableSchema(schema.name, struct, partition=partition_expr)
    )
