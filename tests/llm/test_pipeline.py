"""Tests for the built-in queries on realistic tables and the pipeline on synthetic test cases."""

import os
import random

import duckdb
import pytest

import corpus_pipeline
from tests.llm.corpus import documents, create_df, edge_case_rows, random_text
from tests.support.compare import to_multiset
from tieout.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries_sql.EXACT_COPIES_SQL),
        (queries.url_verdicts, queries_sql.URL_VERDICTS_SQL),
    ],
    ids=["exact copies", "url verdicts"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(
                os.path.join(sample_dir, f"{name}.parquet")
            ).create_view(name)
        expected = connection.sql(sql)
        actual_df = query(spark, sample_dir)
        assert actual_df.columns == expected.columns and to_multiset(
            actual_df
        ) == to_multiset(expected.fetchall())


def test_toxicity_chain_generalizes_to_held_out_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs_df, labels_df = (
        queries.table(spark, data_dir, name) for name in ("documents", "labels")
    )
    chain = queries.toxicity_chain(docs_df, labels_df.filter("doc_id % 3 != 0"))
    predictions_df = queries.toxicity.classify_toxicity(
        docs_df, chain, queries.REJECTED_CATEGORIES
    ).withColumnRenamed("toxic", "flagged")
    confusion_matrix = to_multiset(
        labels_df.filter("doc_id % 3 = 0")
        .join(predictions_df, "doc_id")
        .select("toxic", "flagged")
    )
    assert (
        confusion_matrix[1, True] >= 9 * confusion_matrix[1, False]
        and confusion_matrix[0, True] <= 0.01 * confusion_matrix[0, False]
    )


def write_input_tables(
    spark, data_dir, docs: list, labels: list, benchmark_items: list
) -> str:
    documents(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_exactly_the_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = random_text(rng, 30)
    texts = {n: random_text(rng, rng.randint(20, 250)) for n in range(160)}
    # "Grubnik" and "florp" are synthetic toxic terms.
    toxic = {
        n: f"{random_text(rng, 60)} grubnik {random_text(rng, 60)} florp grubnik"
        for n in range(200, 240)
    }
    injected = {
        300: texts[0],
        301: texts[1].replace(" ", "\n"),
        302: f"{random_text(rng, 50)} {benchmark_text} {random_text(rng, 9)}",
    }
    labels = [(n, 1, int(n in toxic)) for n in [*range(120), *range(200, 230)]]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        [*(texts | toxic | injected).items(), *edge_case_rows(3000)],
        labels,
        [(1, benchmark_text)],
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids = {row.doc_id for row in docs_df.collect()}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(toxic), {0, 9001}, {301, 9003}, {302}]
    ):
        filtered_df = stage(spark, docs_df, data_dir)
        assert filtered_df.dtypes == docs_df.dtypes
        filtered_df.write.parquet(f"{data_dir}/{name}")
        docs_df, expected_ids = (
            spark.read.parquet(f"{data_dir}/{name}"),
            expected_ids - dropped_ids,
        )
        # The duplicated row is not toxic, so both copies remain until deduplication.
        duplicate_ids = [9008] if name == "toxicity" else []
        assert to_multiset(docs_df.select("doc_id")) == to_multiset(
            [(doc_id,) for doc_id in [*expected_ids, *duplicate_ids]]
        ), name
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    } == expected_ids


def test_pipeline_handles_empty_tables(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [], [])
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []
