"""Split payment matching: match one bank movement to multiple ledger entries.

Given enough unmatched entries, some subset sums to almost any amount by chance, so groups of related
entries are matched first. The grouping strategies, from strongest to weakest, are:

- ``same_booking``: entries with the same account number, timestamp and sign;
- ``same_day``: entries with the same account number and day, regardless of sign;
- ``banked_together``: entries with the same account number and sign since the previous unmatched movement.

Each group is first tried in full or with one entry excluded, which needs only aggregations and finds nearly
all true splits. The remaining entries go through the exact search in :mod:`tieout.operators.subsets`.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
)

from tieout.functions.money import AMOUNT_TYPE
from tieout.operators.matching import (
    MATCH_KEYS,
    allocate_matches,
    assign_bank_days,
    count_items,
    split_by_confirmation,
)
from tieout.operators.skew import join_summary
from tieout.operators.subsets import match_subsets
from tieout.rules import Rules
from tieout.sources.workspace import materialize

_BOOKING_KEYS = ["account_number", "day", "posted_at", "is_credit"]


def match_split_payments(
    entries: DataFrame, movements: DataFrame, rules: Rules
) -> DataFrame:
    """Match the outputs of ``matching.get_unmatched_items``, using each entry and movement at most once.

    Returns one row per matched entry. Rows with the same ``split_id`` (the ``entry_id`` of one of them)
    sum to one movement of ``bank_amount`` on ``bank_day``. ``parts`` is the number of entries in the split,
    ``basis`` is the grouping strategy, and ``chosen_from`` is the size of the candidate group: the larger it
    is, the more likely the match is coincidental. A movement stays unmatched only if no subset of the
    remaining entries in its clearing window sums to it.
    """
    entries = materialize(
        entries.withColumns({"is_credit": col("amount") > 0, "booked_on": col("day")})
    )
    booking_matches, movements = _match_entry_groups(
        entries, movements, _BOOKING_KEYS, rules
    )

    entries = entries.join(booking_matches, "entry_id", "left_anti")
    day_matches, movements = _match_entry_groups(
        entries, movements, ["account_number", "day"], rules
    )

    entries = entries.join(day_matches, "entry_id", "left_anti")
    shifted = _shift_to_next_movement_day(entries, movements, rules)
    same_day_rules = replace(rules, clearing_days=0)
    batch_matches, movements = _match_entry_groups(
        shifted, movements, ["account_number", "day", "is_credit"], same_day_rules
    )

    matches_by_basis = {
        "same_booking": booking_matches,
        "same_day": day_matches,
        "banked_together": batch_matches,
    }
    group_matches = [
        matches.withColumn("basis", lit(basis))
        for basis, matches in matches_by_basis.items()
    ]
    unmatched = materialize(
        entries.join(batch_matches, "entry_id", "left_anti").drop(
            "is_credit", "booked_on"
        )
    )
    return reduce(
        DataFrame.unionByName, group_matches, match_subsets(unmatched, movements, rules)
    )


def exclude_split_bookings(
    entries: DataFrame, movements: DataFrame, rules: Rules
) -> DataFrame:
    """Return the unmatched entries whose booking is not a candidate split of any unmatched movement."""
    entries = entries.withColumn("is_credit", col("amount") > 0)
    return join_summary(
        entries,
        _generate_group_candidates(entries, movements, _BOOKING_KEYS, rules),
        _BOOKING_KEYS,
        "left_anti",
    ).drop("is_credit")


def _shift_to_next_movement_day(
    entries: DataFrame, movements: DataFrame, rules: Rules
) -> DataFrame:
    """Set each entry's ``day`` to that of the first unmatched movement in its clearing window.

    Only movements with the same account number and sign are considered.
    """
    join_keys = ["account_number", "is_credit", "booked_on"]
    lookback_day = explode(sequence(date_sub("day", rules.clearing_days), "day"))
    exploded = movements.withColumn("is_credit", col("amount") > 0).withColumn(
        "booked_on", lookback_day
    )
    return join_summary(
        entries.drop("day"),
        exploded.groupBy(*join_keys).agg(F.min("day").alias("day")),
        join_keys,
    )


def _match_entry_groups(
    entries: DataFrame, movements: DataFrame, keys: Sequence[str], rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Match entry groups to movements and return the matched entries and the remaining movements."""
    candidates = materialize(
        _generate_group_candidates(entries, movements, keys, rules)
    )
    if candidates.isEmpty():
        matched_groups = candidates.withColumn("bank_day", col("day")).limit(0)
    else:
        # Allocate movements to groups with the same logic used for single entries.
        allocation = materialize(
            allocate_matches(count_items(candidates, movements, "bank_left"), rules)
        )
        matched_groups = materialize(
            assign_bank_days(candidates, allocation).filter("bank_day IS NOT NULL")
        )
        movements = allocation.filter("bank_left > 0").select(*MATCH_KEYS, "bank_left")
    splits = matched_groups.withColumnsRenamed(
        {"entry_id": "split_id", "amount": "bank_amount"}
    )
    matched_entries = join_summary(entries, splits, keys).filter(
        "entry_id IS DISTINCT FROM stray_id"
    )
    group_size = col("parts") + isnotnull("stray_id").cast("int")
    columns = [
        "entry_id",
        *MATCH_KEYS,
        "split_id",
        "bank_day",
        "bank_amount",
        "parts",
        group_size.alias("chosen_from"),
    ]
    # Materialize the matches, since every later strategy reads them several times to exclude them.
    return (
        materialize(
            matched_entries.withColumn("day", col("booked_on")).select(*columns)
        ),
        movements,
    )


def _generate_group_candidates(
    entries: DataFrame, movements: DataFrame, keys: Sequence[str], rules: Rules
) -> DataFrame:
    """Return at most one subset per group whose sum matches a movement within the clearing window.

    Each candidate is a single row shaped like a ledger item.
    """
    # Entries with equal amounts are interchangeable, so only one per amount needs to be tried for exclusion.
    amounts = entries.groupBy(*keys, "amount").agg(
        F.min("entry_id").alias("first_id"),
        F.max("entry_id").alias("stray_id"),
        count("*").alias("copies"),
    )
    groups = amounts.groupBy(*keys).agg(
        F.min("first_id").alias("lowest_id"),
        F.max("stray_id").alias("highest_id"),
        F.sum(col("amount") * col("copies")).alias("total"),
        F.sum("copies").alias("size"),
    )
    full_groups = groups.filter("size > 1").selectExpr(
        *keys, "lowest_id AS entry_id", "total AS amount", "size AS parts"
    )
    leave_one_out = join_summary(amounts, groups.filter("size > 2"), keys).selectExpr(
        *keys,
        "if(stray_id = lowest_id, highest_id, lowest_id) AS entry_id",
        "total - amount AS amount",
        "size - 1 AS parts",
        "stray_id",
    )
    candidates = full_groups.unionByName(leave_one_out, allowMissingColumns=True)
    confirmed, _ = split_by_confirmation(
        candidates.withColumn("amount", col("amount").try_cast(AMOUNT_TYPE)),
        movements,
        rules.clearing_days,
    )
    # Prefer the full group: its stray_id is null, and nulls sort first.
    best = F.min(struct("stray_id", "entry_id", "amount", "parts"))
    return confirmed.groupBy(*keys).agg(best.alias("best")).select(*keys, "best.*")
