"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ka ro mi tu sen la vé do ran pi ol ne zu bar ti ño".split()
VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(_SYLLABLES, repeat=length)
]
_ZIPF = list(accumulate(1 / (rank + 3) for rank in range(len(VOCABULARY))))

# Column names that the operators use internally.
_COLLIDING_COLUMNS = "key size count bits keep kept shard slot score bucket rows length offset piece draw host digest".split()


def words(rng: random.Random, num_words: int) -> list[str]:
    """Sample words from a Zipf distribution to mimic natural-language frequencies."""
    return rng.choices(VOCABULARY, cum_weights=_ZIPF, k=num_words)


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate a random text of ``num_words`` words."""
    return " ".join(words(rng, num_words))


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Coalesce to at most three partitions and add columns that test the operators' handling of name collisions."""
    return df.coalesce(3).withColumns(
        {name: lit("unrelated") for name in _COLLIDING_COLUMNS}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return with_colliding_columns(create_df(spark, rows, "doc_id bigint, text string"))


def edge_case_rows(
    long_text_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, special-character and very long texts, null and boundary IDs, and a duplicate."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (9005, "  ÉCOLE École\u00a0école 東京 🙂 a\x00b \x1c\u2003 It's 42!\n"),
        (9006, random_text(random.Random(6), long_text_words)),
        (9007, "x" * 5000),
        (None, "a text without an id"),
        (-(2**63), "the smallest id"),
        (2**63 - 1, "the largest id"),
        (9008, "a row that is there twice"),
        (9008, "a row that is there twice"),
    ]
