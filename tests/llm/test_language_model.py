"""Test that context mixing yields valid, predictive probabilities and the unigram baseline matches a reference."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support.compare import metric_total
from tieout.llm import context_mixing, event_counts, language_model
from tieout.llm.context_mixing import score_with_mixing_model, train_mixing_model
from tieout.llm.frames import BROADCAST_KEYS_SETTING
from tieout.llm.language_model import score_documents
from tieout.llm.phrases import Phrases, distinct, distinct_numbers, events_of


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [random_text(rng, 200) + " once upon a time" for _ in range(200)]
    return train_mixing_model(documents(spark, enumerate(texts)))


def bits(model, *texts: str) -> np.ndarray:
    return context_mixing._code_lengths(
        model.trees, model.table.look_up, context_mixing._TextStream.of(pa.array(texts))
    )


def build_shard(texts: list[str]) -> event_counts.PhraseCounts:
    stream = context_mixing._TextStream.of(pa.array(texts))
    phrases = Phrases(stream.data)
    return phrases.strings, phrases.counts(stream.coded())


def answers(
    model, shard: event_counts.PhraseCounts, query_phrases: pa.Array
) -> pa.Array:
    build_entries = partial(context_mixing._event_entries, model.trees)
    return event_counts._lookup_phrases(
        shard, event_counts._merge_counts([]), query_phrases, build_entries
    )


def peak_array_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_unseen_text_compresses_better_than_scrambled_text(spark, model):
    rng = random.Random(2)
    text = random_text(rng, 300)
    docs = documents(spark, [(1, text), (2, "".join(rng.sample(text, len(text))))])
    natural, scrambled = (
        score_with_mixing_model(docs, model).orderBy("doc_id").collect()
    )
    assert (
        natural.bits_per_byte < 2.2
        and scrambled.bits_per_byte > 2 * natural.bits_per_byte
    )
    assert natural.coded_bytes == len(text.encode()) + 2
    assert natural.score == pytest.approx(-natural.bits * math.log10(2))


def test_word_order_affects_score(model):
    ordered_bits, shuffled_bits = bits(model, "once upon a time", "a once time upon")
    assert ordered_bits + 8 < shuffled_bits


@pytest.mark.parametrize("length", [1, 20, 33, 500])
def test_next_byte_probabilities_sum_to_one(model, length):
    stream = context_mixing._TextStream.of(
        pa.array([random_text(random.Random(3), 200)] * 257)
    )
    stream.data[stream.starts[:256] + length] = np.arange(256)
    stream = stream._replace(lengths=np.array([length + 1] * 256 + [length]))
    code_lengths = context_mixing._code_lengths(
        model.trees, model.table.look_up, stream
    )
    assert np.exp2(code_lengths[256] - code_lengths[:256]).sum() == pytest.approx(
        1, abs=1e-3
    )


def test_score_is_independent_of_other_texts_in_batch(model):
    rng = random.Random(4)
    texts = [random_text(rng, num_words) for num_words in (0, 1, 700, 40, 3000, 2)]
    assert bits(model, *texts) == pytest.approx(
        [bits(model, text)[0] for text in texts], rel=1e-6
    )


def test_online_learning_reduces_code_length(model, monkeypatch):
    text = random_text(random.Random(5), 2000)
    adaptive_bits = bits(model, text)
    monkeypatch.setattr(context_mixing._OnlineMixer, "learn", lambda *_: None)
    assert adaptive_bits < bits(model, text)


def test_unrelated_training_contexts_do_not_affect_score(spark, monkeypatch):
    trees = context_mixing.DecisionTrees.from_counts(
        np.zeros((2**context_mixing._TREE_BITS, 256))
    )
    monkeypatch.setattr(context_mixing.DecisionTrees, "from_counts", lambda _: trees)
    rng = random.Random(7)
    text = random_text(rng, 300)
    # Synthetic random numbers that share no context with the text.
    numbers = [str(rng.randrange(10**11, 10**12)) for _ in range(80_000)]

    def train_and_score(unrelated_words: list[str]) -> float:
        trained_model = train_mixing_model(
            documents(spark, [(1, text), (2, " ".join(unrelated_words))])
        )
        return (
            score_with_mixing_model(documents(spark, [(1, text)]), trained_model)
            .first()
            .bits
        )

    assert train_and_score(numbers) == pytest.approx(
        train_and_score(numbers[:1]), rel=1e-6
    )


@pytest.mark.parametrize(
    ("training_words", "shard_events"),
    [(3000, 5000), (1, 1)],
    ids=["full", "some empty"],
)
def test_sharded_scores_match_broadcast_scores(
    spark, settings, monkeypatch, training_words, shard_events
):
    rng = random.Random(8)
    train_docs = documents(
        spark, [(n, random_text(rng, training_words)) for n in range(3)]
    )
    docs = train_docs.union(documents(spark, edge_case_rows()))
    expected = (
        score_with_mixing_model(docs, train_mixing_model(train_docs))
        .orderBy("doc_id")
        .collect()
    )

    settings({BROADCAST_KEYS_SETTING: 0})
    monkeypatch.setattr(event_counts, "_SHARD_EVENTS", shard_events)
    sharded_model = train_mixing_model(train_docs)
    assert sharded_model.table is None and sharded_model.counts.shards > 10
    actual = score_with_mixing_model(docs, sharded_model).orderBy("doc_id").collect()
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row.bits for row in actual] == pytest.approx(
        [row.bits for row in expected], rel=1e-6
    )
    assert score_with_mixing_model(documents(spark, []), sharded_model).collect() == []


@pytest.mark.parametrize("held_out", ["doc_id % 5 = 0", "false", "true"])
def test_sharded_scores_match_broadcast_scores_on_edge_case_rows(
    spark, settings, monkeypatch, held_out
):
    rng = random.Random(20)
    docs = documents(
        spark,
        [*enumerate(random_text(rng, 100) for _ in range(30)), *edge_case_rows(20_000)],
    )
    expected = score_documents(docs, expr(held_out)).orderBy("doc_id").collect()

    settings({BROADCAST_KEYS_SETTING: 0})
    monkeypatch.setattr(event_counts, "_SHARD_EVENTS", 5000)
    actual = score_documents(docs, expr(held_out)).orderBy("doc_id").collect()
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5:] for row in actual] == [
        pytest.approx(row[5:], rel=1e-6) for row in expected
    ]


def test_model_join_runs_once_on_held_out_documents_only(spark, settings, monkeypatch):
    rng = random.Random(21)
    joined_ids = []
    original_join = event_counts.EventCounts.join

    def spy_join(counts, batches_df, *args):
        batches = [
            context_mixing._deserialize_batch(row)
            for row in batches_df.toArrow().to_pylist()
        ]
        joined_ids.append(
            sorted(
                doc_id for batch in batches for doc_id in batch["doc_id"].to_pylist()
            )
        )
        return original_join(counts, batches_df, *args)

    settings({BROADCAST_KEYS_SETTING: 0})
    monkeypatch.setattr(event_counts, "_SHARD_EVENTS", 5000)
    monkeypatch.setattr(event_counts.EventCounts, "join", spy_join)
    docs = documents(spark, enumerate(random_text(rng, 100) for _ in range(30)))
    assert (
        score_documents(docs, col("doc_id") % 10 == 0).filter("score < 0").count() == 30
    )
    assert joined_ids == [[0, 10, 20]]


def test_stored_counts_are_smaller_than_twice_the_text_size(spark):
    rng = random.Random(9)
    # Synthetic vocabulary, large enough that nearly every bigram is unique.
    vocabulary = ["".join(rng.choices("abcdef", k=8)) for _ in range(3000)]
    text = " ".join(rng.choices(vocabulary, k=60_000))
    stored_counts = train_mixing_model(
        documents(spark, [(1, text)])
    ).counts.rows.toArrow()
    assert stored_counts.nbytes < 2 * len(text)


def test_skewed_shard_lookup_uses_bounded_memory(model):
    rng = random.Random(10)
    # Synthetic words, each preceded by the same frequent word.
    shard = build_shard(
        [" ".join(f"the {rng.getrandbits(40):x}" for _ in range(100_000))]
    )
    assert (
        peak_array_bytes(lambda: answers(model, shard, shard[0])) < 10 * shard[0].nbytes
    )


def test_batch_scoring_uses_bounded_memory(model):
    texts = [random_text(random.Random(11), 500)] * 1500
    shard = build_shard(texts)
    stream = context_mixing._TextStream.of(pa.array(texts))
    entries = answers(model, shard, shard[0])
    peak_bytes = peak_array_bytes(
        lambda: context_mixing._mixed_code_lengths(
            model.trees, stream, Phrases(stream.data), entries
        )
    )
    assert peak_bytes < 25 * len(stream.data)


@pytest.mark.parametrize("block_bytes", [1, 50, 1000])
def test_shard_lookup_is_independent_of_block_boundaries(
    model, monkeypatch, block_bytes
):
    rng = random.Random(12)
    shard = build_shard(
        [random_text(rng, 150), "", "a", "x" * 300 + "a", "x" * 300 + "b"]
    )
    stream = context_mixing._TextStream.of(
        pa.array([random_text(rng, 100), "", "a b", "x" * 300 + "c"])
    )
    table = context_mixing.ContextTable.from_counts(
        model.trees, *event_counts._event_counts(*shard)
    )
    monkeypatch.setattr(event_counts, "_BLOCK_BYTES", block_bytes)
    phrases = Phrases(stream.data)
    actual = context_mixing._mixed_code_lengths(
        model.trees, stream, phrases, answers(model, shard, phrases.strings)
    )
    assert (
        actual.tolist()
        == context_mixing._code_lengths(model.trees, table.look_up, stream).tolist()
    )


def test_shard_lookup_hashes_small_fraction_of_phrases(model, monkeypatch):
    rng, hashed_counts = random.Random(15), []
    # Synthetic words.
    shard = build_shard([" ".join(f"{rng.getrandbits(24):x}" for _ in range(20_000))])
    monkeypatch.setattr(
        event_counts,
        "events_of",
        lambda phrases: hashed_counts.append(len(phrases)) or events_of(phrases),
    )
    answers(model, shard, shard[0])
    assert sum(hashed_counts) < len(shard[0]) / 100


def test_shard_lookup_skips_unrequested_contexts(model, monkeypatch):
    rng = random.Random(16)
    computed_counts = []
    original_table_entries = context_mixing._table_entries
    # Synthetic words.
    shard = build_shard([" ".join(f"{rng.getrandbits(24):x}" for _ in range(20_000))])
    expected = answers(model, shard, shard[0])[::5000]
    monkeypatch.setattr(
        context_mixing,
        "_table_entries",
        lambda zeros, ones: computed_counts.append(len(ones))
        or original_table_entries(zeros, ones),
    )
    assert answers(model, shard, shard[0][::5000]) == expected
    assert sum(computed_counts) < len(shard[0]) / 10


@pytest.mark.parametrize("block_bytes", [40, 700, 2**17])
def test_shard_lookup_matches_context_table_for_special_bytes_and_long_prefixes(
    model, monkeypatch, block_bytes
):
    rng = random.Random(17)

    def generate_text(num_words: int) -> str:
        # Synthetic words with long common prefixes, control characters and non-ASCII characters.
        prefixes = rng.choices(["", "", "y" * 27, "y" * 100], k=num_words)
        return " ".join(
            prefix + "".join(rng.choices("ab\0\1é", k=rng.randint(1, 4)))
            for prefix in prefixes
        )

    seen_text = generate_text(40)
    shard = build_shard([seen_text, generate_text(200)])
    stream = context_mixing._TextStream.of(pa.array([seen_text, "", generate_text(30)]))
    table = context_mixing.ContextTable.from_counts(
        model.trees, *event_counts._event_counts(*shard)
    )
    monkeypatch.setattr(event_counts, "_BLOCK_BYTES", block_bytes)
    phrases = Phrases(stream.data)
    actual = context_mixing._mixed_code_lengths(
        model.trees, stream, phrases, answers(model, shard, phrases.strings)
    )
    assert (
        actual.tolist()
        == context_mixing._code_lengths(model.trees, table.look_up, stream).tolist()
    )


def test_ngram_counts_match_reference():
    rng = random.Random(18)
    # Synthetic text with enough distinct n-grams to force evictions from the cache of recent n-grams.
    text = "".join(rng.choices("abcdefghij", k=200_000))
    data = b"\n\n\n\n" + text.encode() + b" \n"
    phrases, counts = build_shard([text])
    actual = {
        phrase[1:]: count
        for phrase, count in zip(phrases.to_pylist(), counts)
        if phrase[0] == 0 and count
    }
    assert actual == Counter(data[start : start + 5] for start in range(len(data) - 4))


@pytest.mark.parametrize(
    "sizes", [[0], [3], [7], [8], [0, 1, 5, 27, 28, 29, 32, 33, 80]]
)
def test_distinct_strings_match_python_sorted_set(sizes):
    rng = random.Random(19)
    suffixes = [bytes(rng.choices(b"\0 a\xff", k=3)) for _ in range(40_000)]
    values = [
        suffix[:size].rjust(size, b"\xc3")
        for suffix, size in zip(suffixes, rng.choices(sizes, k=len(suffixes)))
    ]
    unique_values, inverse_indices = distinct(pa.array(values, pa.large_binary()))
    assert unique_values.to_pylist() == sorted(set(values))
    assert unique_values.take(inverse_indices).to_pylist() == values


def test_sharding_long_words_avoids_skew_and_preserves_scores(
    spark, settings, monkeypatch
):
    rng = random.Random(13)
    # Synthetic words: many short ones, plus a few long ones that account for most of the bytes.
    short_words = [f"{rng.getrandbits(24):x}" for _ in range(5000)]
    long_words = [
        f"z{rng.randrange(100)}" + "ab" * 600 + rng.choice("cd") for _ in range(200)
    ]
    docs = documents(spark, [(1, " ".join(short_words + long_words))])
    expected = score_with_mixing_model(docs, train_mixing_model(docs)).first().bits

    settings({BROADCAST_KEYS_SETTING: 0})
    monkeypatch.setattr(event_counts, "_SHARD_EVENTS", 2**16)
    sharded_model = train_mixing_model(docs)
    shard_sizes = [
        event_counts.strings_in(row).nbytes
        for row in sharded_model.counts.rows.toArrow().to_pylist()
    ]
    assert max(shard_sizes) < 3 * sum(shard_sizes) / sharded_model.counts.shards
    assert score_with_mixing_model(docs, sharded_model).first().bits == expected


@pytest.mark.parametrize(
    ("count", "limit"), [(0, 1), (1, 1), (200_000, 50), (200_000, 2**40), (1000, 2**63)]
)
def test_distinct_numbers_match_numpy_unique(count, limit):
    values = np.random.default_rng(14).integers(limit, size=count)
    expected = np.unique(values, return_inverse=True)
    assert [array.tolist() for array in distinct_numbers(values)] == [
        array.tolist() for array in expected
    ]


def test_unigram_baseline_matches_reference(spark):
    rng = random.Random(6)
    rows = [
        *enumerate(random_text(rng, rng.randint(1, 80)).title() for _ in range(60)),
        *edge_case_rows(100_000),
    ]
    tokens_by_id = defaultdict(list)
    train_counts = Counter()
    for doc_id, text in rows:
        doc_tokens = [*(text or "").encode().lower().split(), None]
        tokens_by_id[doc_id] += doc_tokens
        train_counts.update(doc_tokens if doc_id is not None and doc_id % 5 else [])
    train_total = train_counts.total()

    actual = score_documents(documents(spark, rows), col("doc_id") % 5 == 0).collect()
    assert len(actual) == len(tokens_by_id)
    for row in actual:
        counts = [train_counts[token] for token in tokens_by_id[row.doc_id]]
        assert row.held_out == (row.doc_id is None or row.doc_id % 5 == 0)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(counts),
            np.count_nonzero(counts),
            train_total,
        )
        expected = sum(
            math.log10((count + 0.1) / (train_total + 0.1 * (len(train_counts) + 1)))
            for count in counts
        )
        assert row.base_score == pytest.approx(expected, rel=1e-9)
        assert -math.inf < row.score < 0


def test_joins_only_rare_word_occurrences(spark, monkeypatch):
    rows = [
        (1, "the " * 500 + "cat"),
        (2, "The dog the"),
        (None, "the bird"),
        (3, None),
        (4, "cat"),
        (4, "cat"),
    ]
    monkeypatch.setattr(language_model, "_COMMON_BYTES", 20, raising=False)
    scores = score_documents(documents(spark, rows), col("doc_id") == 2)
    actual = {
        row.doc_id: (row.n_tokens, row.n_known, row.base_score)
        for row in scores.collect()
    }

    def compute_expected(*counts: int) -> tuple:
        score = sum(math.log10((count + 0.1) / 507.4) for count in counts)
        return len(counts), np.count_nonzero(counts), pytest.approx(score, rel=1e-12)

    assert actual == {
        1: compute_expected(*[500] * 500, 3, 4),
        2: compute_expected(500, 0, 500, 4),
        None: compute_expected(500, 0, 4),
        3: compute_expected(4),
        4: compute_expected(3, 4, 3, 4),
    }
    assert metric_total(scores, "numOutputRows", "Generate") == 5


@pytest.mark.parametrize(
    ("words", "width", "taken"), [(100, 5, 101), (1_000_000, 7, 1), (100, 100_000, 1)]
)
def test_broadcast_vocabulary_is_bounded_regardless_of_word_count_or_length(
    spark, words, width, taken
):
    counts_df = spark.range(words).selectExpr(
        f"lpad(id, {width}, '0') AS word", "2L AS count"
    )
    counts_df = counts_df.union(spark.sql("SELECT 'the', 50L"))
    assert language_model._common_words(counts_df).count() == taken


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(documents(spark, [(1, "ab")]), lit(True)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (2, 0, 0)
    assert row.bits_per_byte == pytest.approx(8, rel=1e-5)
    assert score_documents(documents(spark, []), lit(False)).collect() == []
