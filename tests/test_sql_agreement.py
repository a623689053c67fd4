"""Parity tests comparing each query with its reference SQL, where one exists."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support.compare import assert_same_as_sql
from tieout.operators.skew import TASK_ROWS_SETTING
from tieout.queries import estimates
from tieout.queries.catalog import all_queries

QUERIES = all_queries()
EXACT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ != estimates.__name__ and name != "match_split_payments"
]

# Queries to compare on each dataset, keyed by the dataset's fixture name.
CASES = {
    "awkward_dir": EXACT_QUERIES,
    "sample_dir": [
        "account_report",
        "historical_account_report",
        "pending_fee_rule_impact",
        "ledger_mode_disagreement",
        "dashboard_publish",
        "indicator_backfill",
        "difference_causes",
        "offsetting_differences",
        "reconciliation_bridge",
        "match_lines_in_rounds",
        "statement_continuity",
        "month_end_reconciliation",
        "unusual_entries",
        "linked_account_groups",
    ],
    "empty_dir": [
        "daily_reconciliation_run",
        "calendar_days",
        "overdue_aging",
        "tolerance_sweep",
        "indicator_backfill",
        "cash_position",
        "source_extract",
        "source_validation",
        "dashboard_publish",
        "ledger_archive",
        "linked_account_groups",
        "stream_account_report",
    ],
}


def check(spark, name: str, data_dir: str) -> None:
    query = QUERIES[name]
    sql = getattr(import_module(f"{query.__module__}_sql"), f"{name.upper()}_SQL")
    assert_same_as_sql(query(spark, data_dir), sql, data_dir)


@pytest.fixture(scope="module")
def outcomes(request, spark) -> dict[tuple[str, str], Future]:
    """Run the selected cases concurrently, since a query on small tables uses only one core."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    cases = [(params["tables"], params["name"]) for params in selected_params]
    with ThreadPoolExecutor(4) as pool:
        return {
            (tables, name): pool.submit(
                check, spark, name, request.getfixturevalue(tables)
            )
            for tables, name in cases
        }


@pytest.mark.parametrize(
    ("tables", "name"),
    [(tables, name) for tables, names in CASES.items() for name in names],
)
def test_query_matches_reference_sql(outcomes, tables, name):
    outcomes[tables, name].result()


@pytest.mark.parametrize(
    ("name", "task_rows"),
    [
        ("match_lines_in_rounds", 1),
        ("double_posted_entries", 1),
        ("stale_statement_feeds", 1),
        ("reversal_pairs", 3),
        ("unusual_entries", 27),
        ("linked_account_groups", 12),
        ("stream_job_outages", 8),
    ],
)
def test_query_matches_reference_sql_when_groups_exceed_task_row_limit(
    spark, settings, awkward_dir, name, task_rows
):
    settings({TASK_ROWS_SETTING: task_rows})
    check(spark, name, awkward_dir)
