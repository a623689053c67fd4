"""Suggest bank matches for unmatched ledger entries that contain a single booking error.

Uses Fellegi-Sunter (1969) probabilistic record linkage. Exact matches provide the timing distribution
of true matches (m-probabilities). Candidate generation also runs on those matched entries as decoys:
their candidates are known non-matches and provide the timing distribution of random pairs
(u-probabilities). Expectation-maximisation then estimates the proportion of true matches for each
mismatch pattern, which gives the match probability of every candidate.
"""

import json
from functools import reduce
from itertools import count, product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    array_union,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    date_sub,
    datediff,
    desc,
    element_at,
    explode,
    expr,
    flatten,
    floor,
    from_json,
    get,
    hour,
    inline,
    least,
    length,
    lit,
    map_from_arrays,
    minute,
    nullif,
    overlay,
    pmod,
    row_number,
    rpad,
    rtrim,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    unix_date,
    when,
    xxhash64,
)

from tieout.functions.money import cents, zero_if_null
from tieout.operators.matching import MATCH_KEYS, get_unmatched_items
from tieout.operators.splits import exclude_split_bookings
from tieout.rules import Rules
from tieout.sources.workspace import materialize, materialize_all

ERROR_TYPES = ["wrong_date", "wrong_sign", "wrong_digits", "wrong_account"]
# Maps each way an entry can differ from its bank movement to the error type it indicates.
MISMATCH_PATTERNS = {
    "other_day": "wrong_date",
    "opposite_sign": "wrong_sign",
    "other_number": "wrong_account",
    "neighbours_swapped": "wrong_digits",
    "digits_reordered": "wrong_digits",
    "point_moved": "wrong_digits",
    "one_digit_mistyped": "wrong_digits",
}
# Whole amounts match by chance far more often, so each pattern has a separate class for them.
_CLASSES = list(product(MISMATCH_PATTERNS, ("with cents", "whole")))

_DATE_GAP_BUCKETS = ["same day", "in time", "a week off", "further off"]
# Midnight usually means the time of day is missing, so agreement on it is weaker evidence.
_TIME_OF_DAY_BUCKETS = [
    "different",
    "one at midnight",
    "same minute",
    "both at midnight",
]
_TIMING_BUCKETS = list(product(_DATE_GAP_BUCKETS, _TIME_OF_DAY_BUCKETS))

_ENTRY_COLUMNS = ["entry_id", *MATCH_KEYS, "posted_at"]
_BANK_MATCH_KEYS = ["bank_number", "bank_day", "bank_amount"]
_MOVEMENTS_PER_BUCKET = 1000


def suggest_matches(
    ledger: DataFrame, bank: DataFrame, rules: Rules, min_probability: float = 0.5
) -> DataFrame:
    """Pair each unmatched entry with its most probable unmatched movement, using each movement at most once.

    When a group of identical movements has too few left for the entries that select it, the most probable
    pairs are accepted. The other entries are retried against the remaining movements until none has a likely match.

    Each row contains the entry, the movement (``bank_number``, ``bank_day``, ``bank_amount``), the mismatch
    pattern (``shape``), the error type (``mistake``) and the match ``probability``.
    """
    ledger, bank = materialize_all(ledger, bank)
    unmatched_entries, unmatched_groups = get_unmatched_items(ledger, bank, rules)
    movements = (
        bank.join(unmatched_groups, MATCH_KEYS)
        .distinct()
        .toDF(*_BANK_MATCH_KEYS, "bank_at", "bank_left")
    )
    unmatched_entries, exact_pairs, movements = materialize_all(
        unmatched_entries, _find_exact_pairs(ledger, bank), movements
    )

    entries_to_match = exclude_split_bookings(
        unmatched_entries, unmatched_groups, rules
    ).select(*_ENTRY_COLUMNS, lit(False).alias("is_decoy"))
    decoys = exact_pairs.filter(_in_clearing_window("bank_at", rules)).select(
        *_ENTRY_COLUMNS, lit(True)
    )
    candidates = materialize(
        _generate_candidate_pairs(entries_to_match.union(decoys), movements, rules, 0)
    )
    probability_table = from_json(
        lit(
            json.dumps(
                _estimate_match_probabilities(exact_pairs, candidates, rules)
                .round(6)
                .tolist()
            )
        ),
        "array<array<double>>",
    )
    probability = get(get(probability_table, "class"), "timing")

    accepted_batches = []
    candidates = candidates.filter("NOT is_decoy")
    for attempt in count(1):
        likely_pairs = candidates.withColumn("probability", probability).filter(
            col("probability") >= min_probability
        )
        best_pairs = materialize(
            _select_best_candidates(
                likely_pairs.select(
                    *_ENTRY_COLUMNS,
                    *_BANK_MATCH_KEYS,
                    "bank_left",
                    "shape",
                    "probability"
                )
            )
        )
        accepted_batches.append(_resolve_match_conflicts(best_pairs))
        retry_entries = materialize(
            best_pairs.join(
                accepted_batches[-1].select("entry_id"), "entry_id", "left_anti"
            ).select(*_ENTRY_COLUMNS)
        )
        if retry_entries.isEmpty():
            break
        matched_counts = accepted_batches[-1].groupBy(*_BANK_MATCH_KEYS).count()
        remaining = _prefilter_movements(movements, retry_entries).join(
            matched_counts, _BANK_MATCH_KEYS, "left"
        )
        remaining = remaining.withColumn(
            "bank_left", col("bank_left") - zero_if_null("count")
        )
        movements = materialize(remaining.filter("bank_left > 0").drop("count"))
        candidates = _generate_candidate_pairs(retry_entries, movements, rules, attempt)

    error_type = map_from_arrays(
        lit(list(MISMATCH_PATTERNS)), lit(list(MISMATCH_PATTERNS.values()))
    )[col("shape")].alias("mistake")
    return reduce(DataFrame.union, accepted_batches).select(
        "entry_id", *MATCH_KEYS, *_BANK_MATCH_KEYS, error_type, "shape", "probability"
    )


def _prefilter_movements(movements: DataFrame, entries: DataFrame) -> DataFrame:
    """Keep movements that share an account number or amount with any entry. No single error changes both."""
    numbers = entries.select(col("account_number").alias("bank_number")).distinct()
    amounts = entries.select(col("amount").alias("bank_amount")).distinct()
    amount_only_matches = movements.join(numbers, "bank_number", "left_anti").join(
        amounts, "bank_amount", "left_semi"
    )
    return movements.join(numbers, "bank_number", "left_semi").unionByName(
        amount_only_matches
    )


def _select_best_candidates(pairs: DataFrame) -> DataFrame:
    """Select each entry's most probable pair, breaking ties by hash so entries do not all pick the same group."""
    sort_key = struct(
        -col("probability"), xxhash64("entry_id", *_BANK_MATCH_KEYS)
    ).alias("order")
    best_pair = F.min(struct(sort_key, *pairs.columns)).alias("best")
    return pairs.groupBy("entry_id").agg(best_pair).select("best.*").drop("order")


def _resolve_match_conflicts(pairs: DataFrame) -> DataFrame:
    """Keep the most probable pairs per movement group, up to its size. Very large groups are split into hash buckets."""
    num_buckets = ceil(col("bank_left") / _MOVEMENTS_PER_BUCKET)
    bucket = pmod(xxhash64("entry_id"), num_buckets)
    capacity = least(
        lit(_MOVEMENTS_PER_BUCKET), col("bank_left") - bucket * _MOVEMENTS_PER_BUCKET
    )
    rank = row_number().over(
        Window.partitionBy(*_BANK_MATCH_KEYS, bucket).orderBy(
            desc("probability"), "entry_id"
        )
    )
    # The constant bound lets Spark apply the rank limit in each task before the shuffle.
    within_capacity = (col("turn") <= _MOVEMENTS_PER_BUCKET) & (col("turn") <= capacity)
    return pairs.withColumn("turn", rank).filter(within_capacity).drop("turn")


def _find_exact_pairs(ledger: DataFrame, bank: DataFrame) -> DataFrame:
    """Return entries whose account number and amount occur once on each side, with the bank timestamp as ``bank_at``."""
    movements = bank.selectExpr("account_number", "amount", "posted_at AS bank_at")
    agg_exprs = [
        F.max(name).alias(name) for name in ("entry_id", "day", "posted_at", "bank_at")
    ]
    return (
        ledger.unionByName(movements, allowMissingColumns=True)
        .groupBy("account_number", "amount")
        .agg(F.count("*").alias("items"), *agg_exprs)
        .filter("items = 2 AND entry_id IS NOT NULL AND bank_at IS NOT NULL")
    )


def _blocking_keys(number_col: str, amount_col: str, side: int) -> Column:
    """Generate blocking keys (``block``) by hashing what each mismatch pattern (``shape``) leaves unchanged.

    ``side`` is 1 for movements and -1 for entries. Transposing two adjacent digits, in an amount or in a
    component of it, changes it by one to nine times a ``step`` of 9, 90, 900, ... Transposition blocks also
    include amounts a few steps further apart, but never more than 36 distinct amounts.
    """
    amount_cents = cents(col(amount_col))
    digits = F.abs(amount_cents).cast("string")
    base_keys = [number_col, amount_cents > 0]

    def build_block(
        pattern: str, *invariants: Column | str, step: Column | None = None
    ) -> Column:
        key = xxhash64(lit(pattern), *invariants).alias("block")
        return struct(
            lit(pattern).alias("shape"), key, lit(step).cast("bigint").alias("step")
        )

    def build_transposition_blocks(position: Column) -> Column:
        step = rpad(lit("9"), position, lit("0")).cast("bigint")
        step_index = call_function("div", F.abs(amount_cents), step) + 18
        buckets = [
            call_function("div", step_index + offset, lit(18))
            for offset in ((-9, 9) if side > 0 else (0,))
        ]
        return array(
            *[
                build_block(
                    "neighbours_swapped",
                    *base_keys,
                    step,
                    amount_cents % step,
                    bucket,
                    step=step
                )
                for bucket in buckets
            ]
        )

    fixed_blocks = array(
        build_block("other_day", number_col, amount_cents),
        build_block("opposite_sign", number_col, side * amount_cents),
        build_block("other_number", amount_cents),
        build_block("digits_reordered", *base_keys, sort_array(split(digits, ""))),
        build_block("point_moved", *base_keys, rtrim(digits, lit("0"))),
    )
    positions = sequence(lit(1), length(digits))
    masked_blocks = transform(
        positions,
        lambda pos: build_block(
            "one_digit_mistyped", *base_keys, overlay(digits, lit("?"), pos)
        ),
    )
    return inline(
        concat(
            fixed_blocks,
            masked_blocks,
            flatten(transform(positions, build_transposition_blocks)),
        )
    )


def _generate_candidate_pairs(
    entries: DataFrame, movements: DataFrame, rules: Rules, attempt: int
) -> DataFrame:
    """Pair each entry with a representative movement for every block, day and time-of-day bucket.

    Any other movement in the block would score the same as a representative, so the candidates always
    include an entry's best score, regardless of block size. The choice among equally scored movements
    varies by entry and attempt, which distributes competing entries across them.

    Each row explodes into dozens of blocks, which Spark's size estimates ignore. Both joins therefore use a
    sort-merge hint: a side that looks small enough to broadcast can take gigabytes.
    """
    day_keys = ["block", "shape", "stepped_amount", "bank_day"]
    minute_keys = [*day_keys, "minute"]
    indexed = movements.select(
        "*",
        _minute_of_day("bank_at").alias("minute"),
        _blocking_keys("bank_number", "bank_amount", 1),
    )
    indexed = indexed.withColumn(
        "stepped_amount", expr("if(step IS NULL, 0, bank_amount)")
    ).drop("step")
    indexed = indexed.withColumn(
        "place",
        row_number().over(Window.partitionBy(*minute_keys).orderBy(*movements.columns)),
    )
    minute_counts = indexed.groupBy(*minute_keys).agg(F.max("place").alias("places"))
    minutes_by_day = minute_counts.groupBy(*day_keys).agg(
        sort_array(collect_list(struct("minute", "places"))).alias("minutes")
    )
    # A date mismatch can fall on any day. All other patterns join on the entry's date bucket.
    is_date_mismatch = col("shape") == "other_day"

    def to_date_bucket(day: Column) -> Column:
        return when(is_date_mismatch, 0).otherwise(
            floor(unix_date(day) / (2 * (rules.clearing_days + 1)))
        )

    date_buckets = sequence(
        to_date_bucket(date_sub("bank_day", rules.clearing_days)),
        to_date_bucket(col("bank_day")),
    )

    # Midnight always sorts first. Of any two later minutes, at least one differs from the entry's.
    entry_hash = xxhash64("entry_id", lit(attempt))
    num_later_minutes = array_size("minutes") - 1
    sampled_positions = [
        when(
            num_later_minutes > 0,
            2 + pmod(pmod(entry_hash, num_later_minutes) + offset, num_later_minutes),
        )
        for offset in range(2)
    ]
    fixed_positions = array(
        lit(1),
        nullif(array_position("minutes.minute", _minute_of_day("posted_at")), lit(0)),
    )
    class_index = (
        array_position(lit(list(MISMATCH_PATTERNS)), col("shape")) - 1
    ) * 2 + expr("int(amount % 1 = 0)")
    return (
        entries.select("*", _blocking_keys("account_number", "amount", -1))
        .withColumn("period", to_date_bucket(col("day")))
        .drop("shape")
        .join(
            minutes_by_day.withColumn("period", explode(date_buckets)).hint("merge"),
            ["block", "period"],
        )
        .filter(is_date_mismatch | _in_clearing_window("bank_day", rules))
        .filter("step IS NULL OR abs(amount - stepped_amount) * 100 div step <= 9")
        .withColumn(
            "position",
            explode(
                array_compact(array_union(fixed_positions, array(*sampled_positions)))
            ),
        )
        .withColumn("chosen", element_at("minutes", col("position").cast("int")))
        .select(
            *entries.columns,
            *day_keys,
            "chosen.minute",
            (1 + pmod(entry_hash, "chosen.places")).alias("place")
        )
        .join(indexed.hint("merge"), [*minute_keys, "place"])
        .withColumns(
            {"class": class_index.cast("int"), "timing": _timing_bucket_index(rules)}
        )
    )


def _in_clearing_window(bank_day_col: str, rules: Rules) -> Column:
    return datediff(bank_day_col, "day").between(0, rules.clearing_days)


def _minute_of_day(timestamp_col: str) -> Column:
    return hour(timestamp_col) * 60 + minute(timestamp_col)


def _timing_bucket_index(rules: Rules) -> Column:
    """Return the ``_TIMING_BUCKETS`` index for an entry's ``posted_at`` and a movement's ``bank_at``."""
    gap_days = datediff("bank_at", "day")
    gap_bucket = (
        when(gap_days == 0, 0)
        .when(_in_clearing_window("bank_at", rules), 1)
        .when(gap_days.between(-7, rules.clearing_days + 7), 2)
    )
    ledger_minute = _minute_of_day("posted_at")
    bank_minute = _minute_of_day("bank_at")
    time_bucket = 2 * (ledger_minute == bank_minute).cast("int") + (
        least(ledger_minute, bank_minute) == 0
    ).cast("int")
    return gap_bucket.otherwise(3) * len(_TIME_OF_DAY_BUCKETS) + time_bucket


def _estimate_match_probabilities(
    exact_pairs: DataFrame, candidates: DataFrame, rules: Rules
) -> np.ndarray:
    """Estimate the match probability per class and timing bucket from three fixed-size histograms."""
    exact_counts = np.zeros(len(_TIMING_BUCKETS))
    for timing_index, pair_count in (
        exact_pairs.groupBy(_timing_bucket_index(rules)).count().collect()
    ):
        exact_counts[timing_index] = pair_count
    counts = np.zeros((2, len(_CLASSES), len(_TIMING_BUCKETS)))
    for is_decoy, class_index, timing_index, pair_count in (
        candidates.groupBy("is_decoy", "class", "timing").count().collect()
    ):
        counts[int(is_decoy), class_index, timing_index] = pair_count
    candidate_counts, decoy_counts = counts
    # A wrong date puts a pair outside the clearing window; every other error leaves it inside.
    valid_mask = np.array(
        [
            [
                (gap in _DATE_GAP_BUCKETS[2:]) == (pattern == "other_day")
                for gap, _ in _TIMING_BUCKETS
            ]
            for pattern, _ in _CLASSES
        ]
    )

    def normalize(histogram: np.ndarray) -> np.ndarray:
        return (
            histogram * valid_mask / (histogram * valid_mask).sum(axis=1, keepdims=True)
        )

    m_probs = normalize(exact_counts + 0.1)
    u_probs = normalize(decoy_counts + 1)
    match_prior = np.full((len(_CLASSES), 1), 0.5)
    for _ in range(200):
        probability = (
            match_prior
            * m_probs
            / np.where(
                valid_mask, match_prior * m_probs + (1 - match_prior) * u_probs, 1
            )
        )
        match_prior = (
            (candidate_counts * probability).sum(axis=1, keepdims=True) + 1
        ) / (candidate_counts.sum(axis=1, keepdims=True) + 2)
    return probability
