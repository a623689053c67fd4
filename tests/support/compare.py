"""Helpers for comparing Spark results with each other and with reference SQL."""

import os
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tieout.sources.schemas import SOURCE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the source tables in `data_dir`."""
    with duckdb.connect() as connection:
        for schema in SOURCE_SCHEMAS:
            path = os.path.join(data_dir, f"{schema.name}.parquet")
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(schema.name)
        return connection.sql(sql).to_arrow_table()


def to_multiset(rows: DataFrame | list[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def metric_total(collected_df: DataFrame, metric: str, node_name: str = "") -> int:
    """Sum a metric over the executed plan of an already collected DataFrame, optionally filtering by node name prefix."""
    total = 0
    nodes = [collected_df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName().startswith(node_name) and node.metrics().contains(metric):
            total += node.metrics().apply(metric).value()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total


def assert_same_as_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, allowing rounding error only in floating-point columns."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(c.name, c.type.id) for c in actual.schema] == [
        (c.name, c.type.id) for c in expected.schema
    ]
    exact_columns = [
        column.name for column in actual.schema if not pa.types.is_floating(column.type)
    ]

    def to_sorted_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [str(row[name]) for name in exact_columns],
        )

    def with_float_tolerance(row: dict) -> dict:
        return {
            name: value if name in exact_columns else pytest.approx(value, rel=1e-12)
            for name, value in row.items()
        }

    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or actual_row == with_float_tolerance(
            expected_row
        )
