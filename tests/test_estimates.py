"""Tests that compare sketches with exact results and evaluate models on holdout data."""

import math
import os
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.support.compare import to_multiset, metric_total, run_sql
from tests.support.rows import RULES, ledger_entry, create_df
from tieout import Books
from tieout.models.break_risk import backtest_breaks
from tieout.models.outflow import backtest_outflows
from tieout.models.segments import FEATURES
from tieout.operators.differences import daily_differences
from tieout.operators.sketches import approx_difference_quantiles, frequent_line_types
from tieout.queries import estimates
from tieout.queries.defaults import DEFAULT_RULES
from tieout.queries.differences_sql import DAILY_DIFFERENCES_SQL
from tieout.sources.schemas import DAILY_DIFFERENCES, LEDGER_ENTRIES
from tieout.sources.workspace import materialize

LAST_DAY = date(2026, 3, 12)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def assert_quantiles(row: tuple, values: list) -> None:
    """Assert that the row ends with the count, then p50, p90 and p99 taken from `values` within 0.5% rank error."""
    count, *approx_quantiles = row[-4:]
    assert count == len(values) and approx_quantiles == sorted(approx_quantiles)
    for quantile, estimate in zip((0.5, 0.9, 0.99), approx_quantiles, strict=True):
        min_rank = max(1, math.floor((quantile - 0.005) * count))
        max_rank = math.ceil((quantile + 0.005) * count)
        assert estimate in sorted(values)[min_rank - 1 : max_rank]


def difference_row(account_number: int, day: date, difference: Decimal | int) -> tuple:
    return (
        str(account_number),
        day,
        Decimal(0),
        Decimal(0),
        Decimal(difference),
        difference == 0,
    )


def test_approx_active_accounts_are_within_five_percent(spark, data_dir):
    account_ids_by_day = defaultdict(list)
    for day, account_id in sql_rows(
        "SELECT posted_at::DATE, account_id FROM ledger_entries", data_dir
    ):
        if account_id is not None:
            account_ids_by_day[day].append(account_id)
    rows = estimates.approx_active_accounts(spark, data_dir).collect()
    assert sorted(row.day for row in rows) == [
        date(2024, 1, 1) + timedelta(days=n) for n in range(802)
    ]
    for day, entry_count, estimate in rows:
        window_ids = [
            account_id
            for offset in range(30)
            for account_id in account_ids_by_day[day - timedelta(days=offset)]
        ]
        assert entry_count == len(window_ids)
        assert estimate == pytest.approx(len(set(window_ids)), rel=0.05)


def test_arrival_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    delays = defaultdict(list)
    arrival_columns = {
        "ledger_entries": "recorded_at",
        "statement_lines": "loaded_at",
        "manual_balances": "loaded_at",
    }
    for table, column in arrival_columns.items():
        for posted_at, arrived_at in sql_rows(
            f"SELECT posted_at, {column} FROM {table}", data_dir
        ):
            if posted_at and arrived_at:
                delays[table, posted_at.date().replace(day=1)].append(
                    int((arrived_at - posted_at).total_seconds())
                )
    rows = estimates.approx_arrival_delays(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(delays)
    for row in rows:
        assert_quantiles(row, delays[row.source, row.month])


def test_difference_quantiles_are_within_rank_tolerance(spark, data_dir):
    unmatched_sql = f"SELECT day, list(abs(difference)) FROM ({DAILY_DIFFERENCES_SQL}) WHERE NOT matched GROUP BY 1"
    abs_differences_by_day = dict(sql_rows(unmatched_sql, data_dir))
    rows = estimates.approx_difference_quantiles(spark, data_dir).collect()
    assert sorted(row.day for row in rows) == sorted(abs_differences_by_day)
    for row in rows:
        assert_quantiles(row, abs_differences_by_day[row.day])


def test_difference_quantiles_distinguish_amounts_beyond_double_precision(spark):
    amounts = [10**16 + Decimal(cents) / 100 for cents in range(3000)]
    differences_df = create_df(
        spark,
        DAILY_DIFFERENCES,
        [difference_row(n, LAST_DAY, -amount) for n, amount in enumerate(amounts)],
    )
    assert_quantiles(approx_difference_quantiles(differences_df).first(), amounts)


def test_frequent_line_types_match_exact_counts(spark, data_dir):
    line_types = [
        text
        for (text,) in sql_rows(
            "SELECT line_type FROM statement_lines WHERE line_type NOTNULL", data_dir
        )
    ]
    counts = Counter(text.rstrip(" ").lower() for text in line_types)
    expected = [
        (label, count)
        for label, count in counts.items()
        if count * 5000 >= len(line_types)
    ]
    assert to_multiset(
        estimates.approx_frequent_line_types(spark, data_dir)
    ) == to_multiset(expected)


def test_frequent_line_types_avoid_shuffling_unique_labels(spark):
    label_expr = "CASE WHEN id < 40 THEN 'Just enough ' WHEN id < 79 THEN 'too few' WHEN id % 2 = 0 THEN 'COMMON' END"
    lines_df = spark.range(200_000).selectExpr(
        f"coalesce({label_expr}, concat('payment ', id)) AS line_type"
    )
    frequent_df = frequent_line_types(lines_df)
    assert to_multiset(frequent_df) == to_multiset(
        [("just enough", 40), ("common", 99_960)]
    )
    assert metric_total(frequent_df, "shuffleRecordsWritten") < 100


def test_models_beat_baselines_on_realistic_data_across_backtest_periods(spark):
    tables = Books.from_folder(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )
    differences_df = materialize(daily_differences(tables, DEFAULT_RULES))
    results = [
        backtest_breaks(differences_df, LAST_DAY - timedelta(weeks=offset))
        for offset in (0, 2, 4)
    ]
    results += [
        backtest_outflows(tables.ledger_entries, date(2026, month, 1), DEFAULT_RULES)
        for month in (1, 2)
    ]
    assert all(result.model_error < result.baseline_error for result in results)


def test_break_risk_beats_persistence_baseline_without_data_leakage(spark):
    # Synthetic accounts with different probabilities of becoming unmatched and recovering.
    rng, rows = random.Random(6), []
    for account_number in range(1500):
        break_rate, recovery_rate = rng.choice(
            [(0.002, 0.5), (0.25, 0.5), (0.05, 0.002)]
        )
        is_unmatched = False
        for offset in range(60, -1, -1):
            is_unmatched = (
                rng.random() > recovery_rate
                if is_unmatched
                else rng.random() < break_rate
            )
            rows += (
                [
                    difference_row(
                        account_number,
                        LAST_DAY - timedelta(days=offset),
                        50 * is_unmatched,
                    )
                ]
                if rng.random() < 0.95
                else []
            )
    result = backtest_breaks(create_df(spark, DAILY_DIFFERENCES, rows), LAST_DAY)
    assert result.model_error < 0.7 * result.baseline_error

    rows_with_altered_holdout = [
        row if (LAST_DAY - row[1]).days >= 7 else difference_row(*row[:2], 9)
        for row in reversed(rows)
    ]
    rerun_result = backtest_breaks(
        create_df(spark, DAILY_DIFFERENCES, rows_with_altered_holdout), LAST_DAY
    )
    assert to_multiset(rerun_result.predictions.drop("unmatched")) == to_multiset(
        result.predictions.drop("unmatched")
    )


def test_break_risk_covers_accounts_present_on_forecast_and_target_dates(
    spark, awkward_dir
):
    expected = sql_rows(
        f"""SELECT account_number, NOT arg_max(matched, day) FROM ({DAILY_DIFFERENCES_SQL})
            WHERE day IN ('2026-03-05', '2026-03-12') GROUP BY 1 HAVING count(*) = 2""",
        awkward_dir,
    )
    rows = estimates.break_risk_model(spark, awkward_dir).collect()
    assert to_multiset(
        [(row.account_number, row.unmatched) for row in rows]
    ) == to_multiset(expected)
    assert all(0 <= row.risk <= 1 for row in rows)


def test_outflow_forecast_beats_previous_month_baseline_without_data_leakage(spark):
    # Synthetic accounts whose monthly outflows vary around a fixed per-account level.
    rng = random.Random(7)
    months = [datetime(2025, month, 10) for month in range(1, 13)] + [
        datetime(2026, 1, 10),
        datetime(2026, 2, 10),
    ]
    log_means = {account_id: rng.uniform(3, 9) for account_id in range(300)}
    rows = [
        ledger_entry(i, month, -1, round(rng.lognormvariate(mu, 1)))
        for i, mu in log_means.items()
        for month in months
    ]
    result = backtest_outflows(
        create_df(spark, LEDGER_ENTRIES, rows), date(2026, 2, 1), RULES
    )
    assert result.model_error < 0.7 * result.baseline_error

    training_rows = [row for row in reversed(rows) if row[2] != months[-1]]
    rerun_result = backtest_outflows(
        create_df(spark, LEDGER_ENTRIES, training_rows), date(2026, 2, 1), RULES
    )
    assert to_multiset(rerun_result.predictions.drop("actual")) == to_multiset(
        result.predictions.drop("actual")
    )


def test_outflow_forecast_covers_every_account_with_history(spark, awkward_dir):
    expected = sql_rows(
        """SELECT account_id, coalesce(sum(amount) FILTER (
               direction IS DISTINCT FROM 1 AND amount > 0 AND date_trunc('month', posted_at) = '2026-02-01'), 0)
           FROM ledger_entries WHERE account_id NOTNULL GROUP BY 1 HAVING min(posted_at) < '2026-02-01'""",
        awkward_dir,
    )
    rows = estimates.outflow_forecast(spark, awkward_dir).collect()
    assert to_multiset([(row.account_id, row.actual) for row in rows]) == to_multiset(
        expected
    )
    assert all(0 <= row.forecast < math.inf for row in rows)


def test_account_segments_form_compact_converged_clusters(spark, sample_dir):
    segments_df = estimates.account_segments(spark, sample_dir)
    expected_features = sql_rows(
        f"""SELECT account_number, count_if(NOT matched) / count(*), count(*) FILTER (flipped) / count(*),
                   count(*) / 102
            FROM (SELECT *, matched <> lag(matched) OVER (PARTITION BY account_number ORDER BY day) AS flipped
                  FROM ({DAILY_DIFFERENCES_SQL})) GROUP BY 1""",
        sample_dir,
    )
    assert to_multiset(segments_df.drop("segment")) == to_multiset(expected_features)

    segments_pdf = segments_df.toPandas()
    points = segments_pdf[FEATURES].to_numpy()
    labels = segments_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    "name",
    [
        "break_risk_model",
        "outflow_forecast",
        "account_segments",
        "match_suggestion_model",
    ],
)
def test_models_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert getattr(estimates, name)(spark, empty_dir).collect() == []
