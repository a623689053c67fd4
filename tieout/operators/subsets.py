"""Exact subset-sum matching of unmatched ledger entries to unmatched bank movements.

A movement can only match entries with the same account number in the preceding clearing window. Dates are
therefore partitioned into blocks so that movements in non-adjacent blocks never compete for an entry: all
even blocks are searched in parallel, then all odd blocks. Identical entries are aggregated into an *entry
group*, a single row with a count.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tieout.functions.money import cents
from tieout.operators.matching import MATCH_KEYS
from tieout.operators.skew import join_summary, with_running_aggregate, task_rows
from tieout.rules import Rules
from tieout.session import add_package_to_worker_path
from tieout.sources.schemas import (
    AMOUNT_TYPE,
    BIGINT,
    DATE,
    STRING,
    TIMESTAMP_NTZ,
    columns,
)
from tieout.sources.workspace import materialize

# Key functions defining what the entries of a subset must share, from strongest to weakest.
GROUPING_STRATEGIES = {
    "same_booking": lambda group: (group["posted_at"], group["cents"] > 0),
    "same_day": lambda group: group["day"],
    "banked_together": lambda group: group["cents"] > 0,
    "in_time": lambda group: None,
}

_BLOCK_KEYS = ["account_number", "block"]
_ENTRY_GROUP_KEYS = ["account_number", "posted_at", "amount"]
_ALLOCATION_SCHEMA = columns(
    account_number=STRING,
    posted_at=TIMESTAMP_NTZ,
    amount=AMOUNT_TYPE,
    first_turn=BIGINT,
    last_turn=BIGINT,
    bank_day=DATE,
    bank_amount=AMOUNT_TYPE,
    bank_turn=BIGINT,
    parts=BIGINT,
    basis=STRING,
    chosen_from=BIGINT,
)
_MAX_PRECOMPUTED_AMOUNTS = 14
_MAX_CACHED_FAILURES = 2**20
_TASKS_PER_CORE = 4


def find_subset_with_sum(amounts: Sequence[int], target: int) -> list[int] | None:
    """Return the indices of a subset of the non-zero amounts that sums to ``target``, or ``None`` if none exists.

    Precomputes all subset sums of the smallest amounts and searches the larger ones depth first, pruning a
    branch when the remainder is out of bounds or not divisible by the GCD of the undecided amounts. Memory is
    bounded. As with any exact method, run time can be exponential, but only for dozens of amounts whose
    subset sums rarely coincide.
    """
    order = sorted(range(len(amounts)), key=lambda index: abs(amounts[index]))
    values = [amounts[index] for index in order]
    min_sums, max_sums = (
        [0, *accumulate(clamp(value, 0) for value in values)] for clamp in (min, max)
    )
    if not min_sums[-1] <= target <= max_sums[-1]:
        return None
    gcds = [0, *accumulate(values, math.gcd)]
    num_precomputed = min(_MAX_PRECOMPUTED_AMOUNTS, len(values) // 2)
    mask_by_sum = {0: 0}
    for pos in range(num_precomputed):
        mask_by_sum = {
            total + values[pos]: mask | 1 << pos for total, mask in mask_by_sum.items()
        } | mask_by_sum

    # Each search state is (number of undecided amounts, remaining sum, linked list of selected positions).
    stack = [(len(values), target, None)]
    visited = set()
    while stack:
        count, remainder, path = stack.pop()
        if remainder in mask_by_sum:
            selected = [
                pos
                for pos in range(num_precomputed)
                if mask_by_sum[remainder] >> pos & 1
            ]
            while path:
                pos, path = path
                selected.append(pos)
            return [order[pos] for pos in selected]
        is_feasible = (
            count > num_precomputed
            and min_sums[count] <= remainder <= max_sums[count]
            and remainder % gcds[count] == 0
        )
        if is_feasible and (count, remainder) not in visited:
            if len(visited) >= _MAX_CACHED_FAILURES:
                visited.clear()
            visited.add((count, remainder))
            branches = [
                (count - 1, remainder - values[count - 1], (count - 1, path)),
                (count - 1, remainder, path),
            ]
            stack += sorted(branches, key=lambda branch: -abs(branch[1]))
    return None


def _solve_bounded_subset_sum(groups: list[dict], target: int) -> Counter | None:
    """Return how many entries to take from each group to sum to ``target``, or ``None`` if there is no solution.

    Uses binary decomposition: chunks of size 1, 2, 4, ... can represent any count up to the group's size.
    """
    chunks = []
    for index, group in enumerate(groups):
        sizes = [2**power for power in range(group["left"].bit_length() - 1)]
        chunks += [(index, size) for size in (*sizes, group["left"] - sum(sizes))]
    selected = find_subset_with_sum(
        [groups[index]["cents"] * size for index, size in chunks], target
    )
    if selected is None:
        return None
    counts = Counter()
    for index, size in (chunks[pos] for pos in selected):
        counts[index] += size
    return counts


def _filter_eligible_groups(
    groups: list[dict], movement: dict, rules: Rules
) -> list[dict]:
    return [
        group
        for group in groups
        if group["left"]
        and 0 <= (movement["day"] - group["day"]).days <= rules.clearing_days
    ]


def _split_groups_and_movements(table: pa.Table) -> tuple[list[dict], list[dict]]:
    sorted_rows = table.sort_by(
        [(name, "ascending") for name in ("day", "posted_at", "cents")]
    ).to_pylist()
    return [row for row in sorted_rows if row["posted_at"]], [
        row for row in sorted_rows if not row["posted_at"]
    ]


def _allocate_block(
    groups: list[dict], movements: list[dict], rules: Rules
) -> Iterator[dict]:
    """Allocate a block's entries to its movements.

    Consuming entries never makes another movement matchable, so one pass per grouping strategy is enough.
    """
    for basis, key_func in GROUPING_STRATEGIES.items():
        for movement in movements:
            candidates_by_key = defaultdict(list)
            for group in (
                _filter_eligible_groups(groups, movement, rules)
                if movement["left"]
                else []
            ):
                candidates_by_key[key_func(group)].append(group)
            for candidates in reversed(candidates_by_key.values()):
                while movement["left"] and (
                    counts := _solve_bounded_subset_sum(candidates, movement["cents"])
                ):
                    split = {
                        "bank_day": movement["day"],
                        "bank_amount": movement["amount"],
                        "basis": basis,
                    }
                    split |= {
                        "parts": counts.total(),
                        "chosen_from": sum(group["left"] for group in candidates),
                    }
                    for group, count in (
                        (candidates[index], count) for index, count in counts.items()
                    ):
                        rank_range = {
                            "first_turn": group["left"] - count + 1,
                            "last_turn": group["left"],
                        }
                        yield group | split | rank_range | {
                            "bank_turn": movement["left"]
                        }
                        group["left"] -= count
                    movement["left"] -= 1
                    candidates = [group for group in candidates if group["left"]]


def match_subsets(entries: DataFrame, movements: DataFrame, rules: Rules) -> DataFrame:
    """Match until no remaining movement equals the sum of any remaining entries in its clearing window.

    Takes the two outputs of ``matching.get_unmatched_items``, which are read several times, and returns the
    same columns as ``splits.match_split_payments``.
    """
    add_package_to_worker_path(entries.sparkSession)
    groups = entries.groupBy(*_ENTRY_GROUP_KEYS, "day").agg(F.count("*").alias("left"))
    movements = movements.withColumnRenamed("bank_left", "left")
    even_allocations = materialize(_search_blocks(groups, movements, 0, rules))
    remaining = even_allocations.groupBy(*_ENTRY_GROUP_KEYS).agg(
        (F.min("first_turn") - 1).alias("remaining")
    )
    groups = (
        groups.join(remaining, _ENTRY_GROUP_KEYS, "left")
        .withColumn("left", coalesce("remaining", "left"))
        .drop("remaining")
    )
    allocations = even_allocations.union(
        materialize(_search_blocks(groups, movements, 1, rules))
    )

    candidates = entries.join(allocations, _ENTRY_GROUP_KEYS, "left_semi").withColumn(
        "one", lit(1)
    )
    allocated_ranks = allocations.withColumn(
        "turn", explode(sequence("first_turn", "last_turn"))
    )
    matched = materialize(
        with_running_aggregate(
            candidates, _ENTRY_GROUP_KEYS, "entry_id", F.sum, "one", "turn"
        ).join(allocated_ranks, [*_ENTRY_GROUP_KEYS, "turn"])
    )
    split_keys = ["account_number", "bank_day", "bank_amount", "bank_turn"]
    with_split_id = join_summary(
        matched,
        matched.groupBy(*split_keys).agg(F.min("entry_id").alias("split_id")),
        split_keys,
    )
    return with_split_id.select(
        "entry_id",
        *MATCH_KEYS,
        "split_id",
        "bank_day",
        "bank_amount",
        "parts",
        "chosen_from",
        "basis",
    )


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group by ``keys`` for the search.

    The search is CPU-heavy but its input is small, so adaptive query execution would coalesce it into one task.
    """
    return df.repartition(
        _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism, *keys
    ).groupBy(*keys)


def _search_blocks(
    groups: DataFrame, movements: DataFrame, parity: int, rules: Rules
) -> DataFrame:
    """Search the even or odd blocks and return the rank ranges of each entry group allocated to their movements."""
    block_days = 2 * (rules.clearing_days + 1)
    current_block, last_block = (
        floor((unix_date("day") + offset) / block_days)
        for offset in (0, rules.clearing_days)
    )
    groups = groups.withColumn("block", explode(sequence(current_block, last_block)))
    rows = groups.unionByName(
        movements.withColumn("block", current_block), allowMissingColumns=True
    )
    rows = rows.where(pmod("block", 2) == parity).withColumn(
        "cents", cents(col("amount"))
    )
    schema = rows.schema.toNullable()
    row_arrow_schema = to_arrow_schema(schema)
    allocation_arrow_schema = to_arrow_schema(_ALLOCATION_SCHEMA)

    # Proving that a movement has no match is the expensive step, and is independent of other movements. Skewed
    # blocks are salted to spread that check across tasks, and only matchable movements go on to allocation.
    is_movement = isnull("posted_at")
    search_cost = count_if(is_movement) * F.count("posted_at")
    num_tasks = least(
        ceil(search_cost / task_rows(groups)), count_if(is_movement)
    ).alias("tasks")
    movement_salt = array(pmod(xxhash64("day", "amount"), col("tasks")))
    salted = join_summary(
        rows, rows.groupBy(*_BLOCK_KEYS).agg(num_tasks).where("tasks > 0"), _BLOCK_KEYS
    ).withColumn(
        "task",
        explode(
            when(is_movement, movement_salt).otherwise(
                sequence(lit(0), col("tasks") - 1)
            )
        ),
    )

    def filter_matchable(table: pa.Table) -> pa.Table:
        task_groups, task_movements = _split_groups_and_movements(table)
        matchable = [
            row
            for row in task_movements
            if _solve_bounded_subset_sum(
                _filter_eligible_groups(task_groups, row, rules), row["cents"]
            )
        ]
        return pa.Table.from_pylist(matchable, row_arrow_schema)

    def allocate_entries(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_allocate_block(*_split_groups_and_movements(table), rules)),
            allocation_arrow_schema,
        )

    prefiltered = _repartition_and_group(
        salted.where("tasks > 1"), *_BLOCK_KEYS, "task"
    ).applyInArrow(filter_matchable, schema)
    passthrough = salted.where(
        (col("tasks") == 1) | (~is_movement & (col("task") == 0))
    ).select(*rows.columns)
    return _repartition_and_group(
        passthrough.union(prefiltered), *_BLOCK_KEYS
    ).applyInArrow(allocate_entries, _ALLOCATION_SCHEMA)
