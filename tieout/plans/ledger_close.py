"""Ledger close: archive old entries and carry their balances forward so that daily runs scan less data."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import StructType

from tieout.functions.dates import posting_day
from tieout.functions.money import signed_amount, total
from tieout.rules import Rules
from tieout.sources.books import Books
from tieout.sources.schemas import (
    BIGINT,
    LEDGER_ENTRIES,
    TOTAL_TYPE,
    TableSchema,
    columns,
)
from tieout.sources.versioned import VersionedTable
from tieout.sources.workspace import materialize

_ENTRY_TYPES = {column.name: column.dataType for column in LEDGER_ENTRIES.struct}
LIVE_LEDGER = TableSchema(
    "live_ledger",
    columns(**_ENTRY_TYPES | {"amount": TOTAL_TYPE}, archived_entries=BIGINT),
)
LEDGER_ARCHIVE = replace(
    LEDGER_ENTRIES,
    name="ledger_archive",
    struct=StructType([*LEDGER_ENTRIES.struct, *columns(closing=BIGINT)]),
    partition="closing",
)


class ArchiveMismatchError(RuntimeError):
    """Raised when the archived entries do not sum to the balances carried forward."""


class ClosableLedger:
    """A working copy of the ledger and its archive, stored in one folder.

    Each close writes an archive partition, which is committed only once the live ledger has also been
    overwritten. An interrupted close is therefore invisible to readers, and the next one overwrites its partition.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._live = VersionedTable.inside(spark, folder, LIVE_LEDGER)
        self._archive = VersionedTable.inside(spark, folder, LEDGER_ARCHIVE)

    def add(self, entries: DataFrame, batch: str) -> None:
        """Add entries to the live ledger, unless ``batch`` has already been committed."""
        combined = self.live().unionByName(
            entries.withColumn("archived_entries", lit(0))
        )
        self._live.replace(combined, batch)

    def live(self) -> DataFrame:
        """Return unarchived entries, plus one opening balance row per account summarising its ``archived_entries``."""
        return self._live.read()

    def in_place_of_ledger(self, books: Books) -> Books:
        """Return ``books`` with its ledger entries replaced by the live ledger."""
        if not self._live.exists():
            raise LookupError(f"no entries have been added to {self._live.path}")
        return Books(
            lambda schema: (
                self.live() if schema == LEDGER_ENTRIES else books.table(schema)
            )
        )

    def archived(self) -> DataFrame:
        """Return the archived entries in their original form."""
        return self._archive.read(range(self._closings())).drop("closing")

    def close(self, cutoff_date: date, rules: Rules) -> None:
        """Archive the entries posted before ``cutoff_date``. Undated entries remain in the live ledger.

        Balances from the cutoff date onwards and each account's last movement are unchanged in the live ledger.

        Raises:
            ArchiveMismatchError: The archive is corrupt. The live ledger is left unchanged.
        """
        live, closing_id = self.live(), self._closings()
        is_opening_balance = col("archived_entries") > 0
        is_before_cutoff = (posting_day() < cutoff_date).eqNullSafe(True)
        to_archive = live.filter(is_before_cutoff & ~is_opening_balance).withColumn(
            "closing", lit(closing_id)
        )
        if to_archive.isEmpty():
            return
        self._archive.replace(to_archive, partitions=[closing_id])

        opening_balances = materialize(
            _aggregate_opening_balances(
                live.filter(is_before_cutoff | is_opening_balance), rules
            )
        )
        archived = self._archive.read(range(closing_id + 1)).withColumn(
            "archived_entries", lit(0)
        )
        mismatches = (
            opening_balances.union(_aggregate_opening_balances(archived, rules))
            .groupBy(*opening_balances.columns)
            .count()
            .filter("count != 2")
        )
        if mismatch := mismatches.first():
            raise ArchiveMismatchError(
                f"the archived entries of account {mismatch.account_id} do not add up"
            )
        retained = live.filter(~is_before_cutoff & ~is_opening_balance)
        self._live.replace(
            retained.unionByName(opening_balances, allowMissingColumns=True),
            note=str(closing_id + 1),
        )

    def _closings(self) -> int:
        return int(self._live.note() or 0)


def _aggregate_opening_balances(entries: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate entries, including any earlier opening balance rows, into one credit row per account."""
    account_totals = entries.groupBy("account_id").agg(
        F.max("posted_at").alias("posted_at"),
        total(signed_amount(rules)).alias("amount"),
        F.sum(greatest("archived_entries", lit(1))).alias("archived_entries"),
    )
    return account_totals.withColumn("direction", lit(rules.credit_code))
