"""Bitsets of days in the reconciliation period, stored as one bit per day in an array of 64-bit words.

Unlike ``collect_set``, these use a fixed-width aggregation buffer, so aggregation stays in whole-stage codegen
and never falls back to sort-based aggregation. A null bitset or word is treated as empty.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    datediff,
    get,
    getbit,
    greatest,
    least,
    lit,
    shiftright,
    when,
)

from tieout.rules import Rules


def _words(rules: Rules) -> range:
    return range((rules.period_days + 63) // 64)


def _word_and_bit(day: Column | str, rules: Rules) -> tuple[Column, Column]:
    offset = datediff(day, lit(rules.cutoff))
    return shiftright(offset, 6), offset.bitwiseAND(63)


def collect_days(day: Column | str, rules: Rules) -> Column:
    """Aggregate days in the reconciliation period into a bitset."""
    word_index, bit_offset = _word_and_bit(day, rules)
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
    return array(*[bit_or(when(word_index == index, mask)) for index in _words(rules)])


def union_days(
    days: Column | str, rules: Rules, window: WindowSpec | None = None
) -> Column:
    """Aggregate bitsets into their union over a group or window."""
    words = [bit_or(get(days, index)) for index in _words(rules)]
    return array(*[word.over(window) if window else word for word in words])


def day_set_from_range(start: Column | str, end: Column | str, rules: Rules) -> Column:
    """Build a bitset of the days from ``start`` to ``end`` inclusive. Both bounds must be non-null."""

    def build_word(index: int) -> Column:
        low_bit, high_bit = (
            datediff(day, lit(rules.cutoff)) - 64 * index for day in (start, end)
        )
        low_bit = greatest(low_bit, lit(0))
        high_bit = least(high_bit, lit(63))
        all_ones = lit(-1).cast("bigint")
        end_mask = call_function("shiftrightunsigned", all_ones, 63 - high_bit)
        return when(
            low_bit <= high_bit,
            end_mask.bitwiseAND(call_function("shiftleft", all_ones, low_bit)),
        )

    return array(*map(build_word, _words(rules)))


def days_except(
    days: Column | str, excluded_days: Column | str, rules: Rules
) -> Column:
    """Return the set difference of ``days`` minus ``excluded_days``."""
    complement = [
        bitwise_not(coalesce(get(excluded_days, index), lit(0)))
        for index in _words(rules)
    ]
    return array(
        *[get(days, index).bitwiseAND(word) for index, word in enumerate(complement)]
    )


def has_any_day(days: Column | str) -> Column:
    """Return whether the bitset is non-empty."""
    return (array_max(days) != 0) | (array_min(days) != 0)


def contains_day(days: str, day: Column, rules: Rules) -> Column:
    """Return whether the bitset contains ``day``. The result is never null."""
    word_index, bit_offset = _word_and_bit(day, rules)
    return getbit(get(days, word_index), bit_offset).eqNullSafe(1)
