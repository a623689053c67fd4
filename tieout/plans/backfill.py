"""Backfill the indicator history."""

from datetime import datetime

from tieout.functions.dates import timestamp_ntz_literal
from tieout.operators.point_in_time import indicator_by_day
from tieout.rules import Rules
from tieout.sources.books import Books
from tieout.sources.external import ExternalTable
from tieout.sources.schemas import INDICATOR_HISTORY
from tieout.sources.versioned import VersionedTable
from tieout.sources.workspace import materialize


def backfill_history(
    books: Books,
    history: VersionedTable | ExternalTable,
    rules: Rules,
    executed_at: datetime,
) -> None:
    """Write the point-in-time indicator for each day of the period, using only the rows known on that day.

    All days are written in a single load. An interrupted backfill writes nothing, a rerun adds no duplicates, and
    days outside the period are untouched. External tables are append-only, so they receive only the missing days.
    """
    indicators = indicator_by_day(books, rules).withColumn(
        "executed_at", timestamp_ntz_literal(executed_at)
    )
    if isinstance(history, VersionedTable):
        history.upsert(indicators)
    else:
        existing = history.read_or_empty(indicators.sparkSession, INDICATOR_HISTORY)
        history.append(
            materialize(indicators.join(existing, "reference_date", "left_anti"))
        )
