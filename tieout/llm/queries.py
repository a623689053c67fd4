"""Queries that run the corpus operators with production settings on a directory of ``<table>.parquet`` files.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, inline, lit, log1p, struct

from tieout.llm import (
    decontamination,
    exact_dedup,
    language_model,
    packing,
    quality,
    sharding,
    simhash,
    toxicity,
    warc,
)
from tieout.llm.tokens import tokenizer_file
from tieout.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tieout.sources.workspace import create_scratch_folder

REJECTED_CATEGORIES = ("toxic",)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
NUM_SHARDS = 16
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> toxicity.ClassifierChain:
    """Fit a classifier chain that predicts ``spam`` (a quality label of 0) and then ``toxic``."""
    category_labels = labels.select(
        "doc_id", (col("quality") == 0).alias("spam"), "toxic"
    )
    return toxicity.fit_classifier_chain(docs, category_labels, ["spam", "toxic"])


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade documents as low quality (0), well-formed but toxic (1) or good (2); ``keep`` flags a likely 1 or 2."""
    docs = table(spark, data_dir, "documents")
    grade_expr = (
        "CASE WHEN quality = 0 THEN 0 WHEN quality = 1 THEN 2 - toxic END AS grade"
    )
    model = quality.fit_quality_model(
        docs, table(spark, data_dir, "labels").selectExpr("doc_id", grade_expr)
    )
    return quality.grade_documents(docs, model, min_grade=1)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on 90% of the corpus to detect outliers."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 10 == 0
    return language_model.score_documents(
        table(spark, data_dir, "documents"), is_held_out
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict spam and toxicity probabilities for every document, and flag the toxic ones."""
    docs = table(spark, data_dir, "documents")
    scores = toxicity.classify_toxicity(
        docs,
        toxicity_chain(docs, table(spark, data_dir, "labels")),
        REJECTED_CATEGORIES,
    )
    return scores.select(
        "doc_id",
        "toxic",
        "toxicity",
        col("probabilities.spam").alias("spam_probability"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read the records back."""
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    warc.write_archives(
        table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    return warc.read_archives(spark, archive_dir).select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL. Unmatched pages are allowed."""
    rule_structs = array(*[struct(*map(lit, rule)) for rule in URL_RULES])
    rules = (
        spark.range(0, 1, 1, 1)
        .select(inline(rule_structs))
        .toDF("verdict", "host", "path")
    )
    return apply_url_rules(table(spark, data_dir, "pages"), rules)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every document its group of identical texts, of which the largest id stays."""
    return exact_dedup.find_exact_duplicates(table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = table(spark, data_dir, "documents")
    return simhash.find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).drop(
        "text_hash"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and would leak it into the training data."""
    docs = table(spark, data_dir, "documents")
    return decontamination.flag_contamination(
        docs, table(spark, data_dir, "benchmark")
    ).drop("text_hash")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences, splitting only those that exceed the sequence length."""
    docs = table(spark, data_dir, "documents")
    return packing.pack_documents(
        docs, tokenizer_file(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, clustered by language, source and length."""
    dimensions = ["lang", "source", log1p("n_chars")]
    assignments = sharding.shard_documents(
        table(spark, data_dir, "documents"), dimensions, shards=NUM_SHARDS
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )
