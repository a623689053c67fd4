"""Tests that shards are balanced, preserve all rows and partition the metadata space into axis-aligned ranges."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    create_df,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)
from tests.support.compare import to_multiset
from tieout.llm.sharding import shard_documents, write_shards

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string, year double"


def group_by_shard(rows: list) -> dict[int, list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_splits_skewed_sources_and_duplicates_but_colocates_small_groups(spark):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(5, 30)) for _ in range(1500)]
    texts += (
        texts[:300]
        + [
            "a third of all rows is this one text, and it is about as long as the others are"
        ]
        * 900
    )
    years = [None, math.nan, math.inf, *range(2000, 2020)]
    rows = [
        (*row, rng.choice(["hot", "hot", "a", "b", None]), rng.choice(years))
        for row in enumerate(texts)
    ]
    rows += [(*row, None, None) for row in edge_case_rows(50) if row[0] != 9007]

    actual = shard_documents(
        with_colliding_columns(create_df(spark, rows, DOCUMENTS_SCHEMA)),
        ["source", "year"],
        shards=7,
    ).collect()
    encoded_docs = [(row[0], (row[1] or "").encode()) for row in rows]
    assert to_multiset([row[:3] for row in actual]) == to_multiset(
        [(n, len(text) + 1, zlib.crc32(text)) for n, text in encoded_docs]
    )
    sizes = {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in group_by_shard(actual).items()
    }
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) < 1.03 * min(
        sizes.values()
    )
    shard_by_doc_id = {row.doc_id: row.shard for row in actual}
    assert all(shard_by_doc_id[n] == shard_by_doc_id[1500 + n] for n in range(300))


def test_splits_at_weighted_median_of_widest_dimension(spark, tmp_path):
    # The first grid column (x = 0) has as many bytes as the other three combined.
    grid = [
        (4 * x + y, f"{x}{y}".ljust(29 if x == 0 else 9), x, y)
        for x in range(4)
        for y in range(4)
    ]
    docs_df = create_df(spark, grid, "doc_id bigint, text string, x int, y int")
    assignment_df = shard_documents(docs_df, ["x", "y"], target_bytes=60)
    expected = {doc_id: 2 * (x > 0) + (y > 1) for doc_id, _, x, y in grid}
    assert {row.doc_id: row.shard for row in assignment_df.collect()} == expected

    write_shards(docs_df, assignment_df, str(tmp_path / "shards"), rows_per_file=4)
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((tuple(row.document), row.shard) for row in written_rows) == {
        (row, expected[row[0]]): 1 for row in grid
    }


@pytest.mark.parametrize(
    "rows", [[], edge_case_rows()], ids=["no documents", "one text outweighs all"]
)
def test_too_few_documents_leave_shards_empty(spark, rows):
    docs_df = create_df(spark, [(*row, None, None) for row in rows], DOCUMENTS_SCHEMA)
    actual = shard_documents(docs_df, ["source", "year"], shards=4).collect()
    assert len(actual) == len(rows) and set(group_by_shard(actual)) <= {0, 1, 2, 3}
