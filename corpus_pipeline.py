"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir``
is the directory containing the ``labels`` and ``benchmark`` tables. The four filter stages preserve the input
schema. Null text is treated as an empty string, and exact deduplication collapses duplicate rows into one.
Rows with a null ID are processed normally, long texts are not truncated, extra columns pass through
regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tieout.llm import decontamination, exact_dedup, packing, queries, simhash, toxicity
from tieout.llm.tokens import tokenizer_file
from tieout.sources.workspace import create_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier chain on the labelled documents in ``sf_dir`` and drop documents it flags as toxic."""
    chain = queries.toxicity_chain(
        queries.table(spark, sf_dir, "documents"),
        queries.table(spark, sf_dir, "labels"),
    )
    return toxicity.drop_toxic(docs, chain, queries.REJECTED_CATEGORIES)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of identical texts, keep the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of close SimHash fingerprints, keep the document with the smallest id."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, queries.table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return packing.pack_documents(
        docs, tokenizer_file(queries.TOKENIZER), queries.SEQUENCE_TOKENS, queries.END_ID
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in shared scratch storage."""
    df = queries.table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, df, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        df = spark.read.parquet(f"{scratch_dir}/{name}")
    return df
