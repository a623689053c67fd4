"""Scalability tests for large and skewed tables, covering physical plans and skew-handling helpers."""

import random
import re
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit, sort_array

from tests.support.compare import to_multiset, metric_total
from tests.support.rows import (
    RULES,
    balance,
    create_books,
    ledger_entry,
    create_df,
    bank_transaction,
)
from tieout import Books, Rules
from tieout.models import suggestions
from tieout.operators.differences import daily_differences, top_differences_per_day
from tieout.operators.graph import connected_components
from tieout.operators.matching import get_ledger_and_bank_items
from tieout.operators.point_in_time import indicator_by_day
from tieout.operators.report import account_report
from tieout.operators.skew import (
    TASK_ROWS_SETTING,
    join_summary,
    with_running_aggregate,
)
from tieout.queries import ledger, report
from tieout.queries.defaults import DEFAULT_RULES
from tieout.sources.schemas import BIGINT, TableSchema, columns
from tieout.sources.workspace import materialize_all


@pytest.fixture
def nothing_is_small(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final AQE plan, without the "Initial Plan" sections."""
    df.collect()
    plan_lines, initial_plan_indent = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        if (
            initial_plan_indent is not None
            and len(line) - len(line.lstrip(" :")) > initial_plan_indent
        ):
            continue
        initial_plan_indent = line.index("+-") if "== Initial Plan ==" in line else None
        plan_lines.append(line)
    return "\n".join(plan_lines)


def find_file_scans(plan: str, table: str) -> list[str]:
    return re.findall(rf"FileScan .*/{table}\.parquet.*", plan)


def test_report_scans_ledger_once_and_pushes_down_fee_filter(
    spark, sample_dir, nothing_is_small
):
    plan = final_plan(
        account_report(Books.from_folder(spark, sample_dir), DEFAULT_RULES)
    )
    (ledger_scan,) = find_file_scans(plan, "ledger_entries")
    assert "entry_id" not in ledger_scan and "recorded_at" not in ledger_scan
    assert [
        "EqualTo(account_id,178)" in scan
        for scan in find_file_scans(plan, "statement_lines")
    ] == [False, True]
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan)


@pytest.mark.parametrize(
    "query",
    [ledger.spread_current_balance, report.compare_balances, report.tolerance_sweep],
)
def test_calendar_and_grid_queries_avoid_cross_joins_and_scan_ledger_once(
    spark, sample_dir, nothing_is_small, query
):
    plan = final_plan(query(spark, sample_dir))
    assert len(find_file_scans(plan, "ledger_entries")) == 1
    assert not re.search("Cartesian|NestedLoop|Broadcast|FullOuter", plan)


@pytest.mark.parametrize(
    "query", [report.ledger_mode_disagreement, report.pending_fee_rule_impact]
)
def test_both_rule_variants_are_computed_in_one_pass(
    spark, sample_dir, nothing_is_small, query
):
    plan = final_plan(query(spark, sample_dir))
    assert len(find_file_scans(plan, "ledger_entries")) == 1
    assert len(find_file_scans(plan, "statement_lines")) <= 2


def test_backfill_of_stale_feeds_scales_linearly_with_period(spark):
    start = datetime(2025, 12, 1)
    tables = create_books(
        spark,
        accounts=[(1, "1", "Emptied"), (2, "2", "Dormant")],
        ledger_entries=[ledger_entry(1, start, 1, 0), ledger_entry(2, start, 1, 50)],
        statement_lines=[balance(1, start, 0), balance(2, start, 50)],
    )

    def count_generated_rows(days: int) -> int:
        history = indicator_by_day(
            tables, Rules(as_of=start.date() + timedelta(days=days - 1))
        )
        assert {row[1:3] for row in history.collect()} == {(0, 2)}
        return metric_total(history, "numOutputRows", "Generate")

    assert 0 < count_generated_rows(204) <= 2.1 * count_generated_rows(102)


def test_daily_top_n_applies_partial_limit_before_shuffle(
    spark, sample_dir, nothing_is_small
):
    plan = final_plan(
        top_differences_per_day(
            daily_differences(Books.from_folder(spark, sample_dir), DEFAULT_RULES)
        )
    )
    assert re.search("WindowGroupLimit .*Partial", plan)
    assert len(find_file_scans(plan, "ledger_entries")) == 1


def test_candidate_blocking_avoids_broadcast_despite_small_size_estimates(spark):
    entries = [ledger_entry(1, 5, 1, "12.34")]
    lines = [bank_transaction(1, day, "-12.34") for day in range(1, 20)]
    tables = create_books(
        spark,
        accounts=[(1, "1", "Main")],
        ledger_entries=entries,
        statement_lines=lines,
    )
    ledger_items, bank_items = materialize_all(
        *get_ledger_and_bank_items(tables, RULES)
    )
    movements = bank_items.toDF(*suggestions._BANK_MATCH_KEYS, "bank_at").withColumn(
        "bank_left", lit(1)
    )
    candidates = suggestions._generate_candidate_pairs(
        ledger_items, movements, RULES, 0
    )
    assert "Broadcast" not in final_plan(candidates)
    assert sorted(row.bank_day.day for row in candidates.collect()) == [
        5,
        6,
        7,
        8,
        9,
        10,
    ]


def test_join_summary_uses_skew_join_for_hot_key(spark, settings, nothing_is_small):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.shuffle.partitions": 40,
        }
    )
    skewed_df = spark.range(0, 60_000, numPartitions=8).withColumn(
        "key", expr("nullif(if(id % 3 = 0, 0, id), 1)")
    )
    summary = skewed_df.groupBy("key").agg(F.min("id").alias("first"))
    assert "skew=true" in final_plan(join_summary(skewed_df, summary, ["key"]))


@pytest.mark.parametrize(
    ("aggregate", "combine"), [(F.sum, lambda a, b: a + b), (F.max, max)]
)
def test_running_aggregate_is_exact_across_blocks(spark, settings, aggregate, combine):
    rng = random.Random(3)
    sparse_positions = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (3, 21, 43, 63)
        for _ in range(60)
    }
    groups = {
        None: sorted(sparse_positions | {-(2**63), 2**63 - 1}),
        1: list(range(2**20 - 30, 2**20 + 30)),
        2: [7, 9],
    }
    expected = []
    for key, positions in groups.items():
        values = [rng.randrange(-50, 50) for _ in positions]
        expected += [
            (key, *row)
            for row in zip(positions, values, accumulate(values, combine), strict=True)
        ]

    settings({TASK_ROWS_SETTING: 10})
    schema = TableSchema("rows", columns(key=BIGINT, position=BIGINT, value=BIGINT))
    df = create_df(spark, schema, [row[:3] for row in expected])
    assert to_multiset(
        with_running_aggregate(df, ["key"], "position", aggregate, "value", "so_far")
    ) == to_multiset(expected)


def test_connected_components_handles_long_chains_and_star_across_tasks(
    spark, settings
):
    rng = random.Random(4)
    ordered = list(range(1000))
    shuffled = rng.sample(range(-(2**62), -1), 1000)
    spokes = list(range(5000, 6000))
    edges = [
        *zip(ordered, ordered[1:], strict=False),
        *zip(shuffled, shuffled[1:], strict=False),
        *[(spokes[-1], spoke) for spoke in spokes],
        (7777, 7777),
    ]
    settings({TASK_ROWS_SETTING: 400})
    labels = connected_components(
        create_df(spark, TableSchema("edges", columns(a=BIGINT, b=BIGINT)), edges)
    )
    components = (
        labels.groupBy("root")
        .agg(sort_array(collect_list("node")).alias("nodes"))
        .collect()
    )
    assert sorted(row.nodes for row in components) == [
        sorted(shuffled),
        ordered,
        spokes,
        [7777],
    ]
