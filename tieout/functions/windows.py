"""Window specifications shared by the operators."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import coalesce, date_sub, lead, lit


def day_ordered_window(*partition_keys: str) -> WindowSpec:
    """Return a window partitioned by the given keys and ordered by ``day``, nulls first.

    Use it on data already aggregated to one row per key and day. The number of days then bounds the
    partition size, even for skewed keys.
    """
    return Window.partitionBy(*partition_keys).orderBy("day")


def so_far(partition_keys: Sequence[str], order_by: Column | str) -> WindowSpec:
    """Return a cumulative window from the start of the partition through the current row."""
    return (
        Window.partitionBy(*partition_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def effective_end_date(partition_key: str, default_end: date) -> Column:
    """Return a row's last effective date: the day before the key's next row, or ``default_end`` if none exists."""
    return coalesce(
        date_sub(lead("day").over(day_ordered_window(partition_key)), 1),
        lit(default_end),
    )
