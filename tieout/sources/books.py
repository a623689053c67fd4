"""A container for passing the reconciliation source tables between operators."""

from collections.abc import Callable, Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tieout.sources import schemas
from tieout.sources.external import ExternalTable
from tieout.sources.schemas import TableSchema


def get_parquet_sources(folder: str) -> dict[str, ExternalTable]:
    """Map each source table name to the external table at ``<folder>/<name>.parquet``."""
    return {
        s.name: ExternalTable(f"{folder}/{s.name}.parquet")
        for s in schemas.SOURCE_SCHEMAS
    }


class Books:
    """The account master, ledger, bank feeds and run log. Each table is loaded lazily on first access."""

    def __init__(self, open_table: Callable[[TableSchema], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_sources(
        cls, spark: SparkSession, sources: Mapping[str, ExternalTable]
    ) -> Self:
        """Create from sources in any format, keyed by table name and validated against their declared schemas."""

        def open_table(schema: TableSchema) -> DataFrame:
            if schema.name not in sources:
                raise LookupError(f"no source is given for {schema.name}")
            return sources[schema.name].read(spark, schema)

        return cls(open_table)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Create from the tables of :func:`get_parquet_sources`, validated against their declared schemas."""
        return cls.from_sources(spark, get_parquet_sources(folder))

    @classmethod
    def from_frames(cls, **dataframes: DataFrame) -> Self:
        """Create from DataFrames that already have the declared schemas, keyed by table name."""
        return cls(lambda schema: dataframes[schema.name])

    def table(self, schema: TableSchema) -> DataFrame:
        """Return the table for the given schema, loading it on first access."""
        if schema.name not in self._opened:
            self._opened[schema.name] = self._open_table(schema)
        return self._opened[schema.name]

    @property
    def accounts(self) -> DataFrame:
        """One row per internal account. Several can share a bank account number."""
        return self.table(schemas.ACCOUNTS)

    @property
    def ledger_entries(self) -> DataFrame:
        """Bank transactions as booked in the accounting system."""
        return self.table(schemas.LEDGER_ENTRIES)

    @property
    def statement_lines(self) -> DataFrame:
        """The bank feed of transactions, balances and pending fees."""
        return self.table(schemas.STATEMENT_LINES)

    @property
    def manual_balances(self) -> DataFrame:
        """Manually entered bank balances."""
        return self.table(schemas.MANUAL_BALANCES)

    @property
    def monthly_balances(self) -> DataFrame:
        """Month-end bank balances stored in the accounting system."""
        return self.table(schemas.MONTHLY_BALANCES)

    @property
    def run_log(self) -> DataFrame:
        """One row per attempt of every scheduled job."""
        return self.table(schemas.RUN_LOG)
