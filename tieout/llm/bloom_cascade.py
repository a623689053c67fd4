"""A Bloom filter cascade for exact membership tests over a known universe of keys."""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from tieout.llm.frames import bigint_array_literal
from tieout.sources.workspace import materialize

# A level with k hash functions is sized for a false positive rate of 1 / 2**k.
_FIRST_HASHES, _LATER_HASHES = 10, 4


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter, stored as a bitset of 64-bit words and the seeds of its hash functions."""

    words: tuple[int, ...]
    seeds: range

    def may_hold(self, key: Column) -> Column:
        """Return whether the filter might contain the key, i.e. all of the key's bits are set."""
        words = bigint_array_literal(self.words)
        positions = _bit_positions(key, self.seeds, len(self.words))
        return reduce(
            operator.and_,
            [
                getbit(words[_word(position)], _bit_offset(position)) == 1
                for position in positions
            ],
        )


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters in which each level stores the previous level's false positives.

    Level 0 stores the member keys, level 1 the non-members that pass level 0, level 2 the members that
    pass level 1, and so on.
    """

    levels: tuple[BloomLevel, ...]

    def holds(self, key: Column) -> Column:
        """Return whether the key is a member. Exact for every key in the universe used to build the cascade."""
        is_member = when(key.isNull(), False)
        for depth, level in enumerate(self.levels):
            is_member = is_member.when(~level.may_hold(key), depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = 32 * 2**20
) -> BloomCascade:
    """Build a cascade from the ``key`` column of ``members_df`` that is exact for every ``key`` in ``universe_df``.

    The universe is scanned once, and only the roughly 0.1% that passes the first level is shuffled. Null
    and duplicate keys are ignored. The cascade is embedded in the query plan, so one that would exceed
    ``max_bytes`` raises ``ValueError`` before its bits are collected. Each member key takes about two bytes.
    """
    members_df = members_df.select("key").dropna()
    levels = []
    level_keys_df = members_df
    key_count = members_df.distinct().count()
    candidates_df = None
    while key_count:
        first_seed = levels[-1].seeds.stop if levels else 0
        seeds = range(
            first_seed, first_seed + (_LATER_HASHES if levels else _FIRST_HASHES)
        )
        num_words = math.ceil(key_count * len(seeds) / math.log(2) / 64)
        if 8 * (num_words + sum(len(level.words) for level in levels)) > max_bytes:
            raise ValueError(
                f"the cascade needs more than {max_bytes} bytes; raise max_bytes or split the list"
            )
        levels.append(_build_level(level_keys_df, seeds, num_words))

        passes_filter = levels[-1].may_hold(col("key"))
        # Keys this level should reject. Any that pass are false positives, which the next level must store.
        should_reject = col("listed") == (len(levels) % 2 == 0)
        if candidates_df is None:
            positives_df = (
                universe_df.select("key", lit(False).alias("listed"))
                .dropna()
                .filter(passes_filter)
            )
            combined_df = positives_df.union(members_df.withColumn("listed", lit(True)))
            candidates_df = materialize(
                combined_df.groupBy("key").agg(F.max("listed").alias("listed"))
            )
        else:
            candidates_df = candidates_df.filter(~should_reject | passes_filter)
        level_keys_df = candidates_df.filter(should_reject)
        key_count = level_keys_df.count()
    return BloomCascade(tuple(levels))


def _build_level(keys_df: DataFrame, seeds: range, num_words: int) -> BloomLevel:
    position = col("place")
    mask = call_function("shiftleft", lit(1).cast("bigint"), _bit_offset(position))
    positions_df = keys_df.select(
        explode(array(*_bit_positions(col("key"), seeds, num_words))).alias("place")
    )
    words = dict(positions_df.groupBy(_word(position)).agg(bit_or(mask)).collect())
    return BloomLevel(tuple(words.get(index, 0) for index in range(num_words)), seeds)


def _bit_positions(key: Column, seeds: range, num_words: int) -> list[Column]:
    return [pmod(xxhash64(lit(seed), key), lit(64 * num_words)) for seed in seeds]


def _word(position: Column) -> Column:
    return shiftright(position, 6).cast("int")


def _bit_offset(position: Column) -> Column:
    return position.bitwiseAND(63).cast("int")
