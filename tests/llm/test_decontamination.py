"""Test leak detection for recall and false positives, and check the SVD against a dense reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import documents, create_df, edge_case_rows, random_text, words
from tests.support.compare import to_multiset
from tieout.llm.decontamination import (
    lcs_length,
    flag_contamination,
    drop_contaminated,
    find_leaks,
)
from tieout.llm.frames import BROADCAST_KEYS_SETTING
from tieout.llm.latent_space import TERMS, Passages, fit_latent_space

ITEMS_SCHEMA = "item_id bigint, text string"


@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 4), max_size=70)
)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_token in left:
        prev_row, row = row, [0]
        for index, right_token in enumerate(right):
            row.append(
                prev_row[index] + 1
                if left_token == right_token
                else max(prev_row[index + 1], row[-1])
            )
    assert lcs_length(left, right) == row[-1]


def dense(passages: Passages) -> np.ndarray:
    matrix = np.array(
        [np.bincount(terms, minlength=TERMS) for terms in passages.terms()], np.float32
    )
    matrix[:, 0] = 0
    return matrix


def test_sparse_matrix_products_match_dense():
    rng = random.Random(1)
    np_rng = np.random.default_rng(1)
    passages = Passages.of(
        pa.array(
            [random_text(rng, num_words) for num_words in (0, 3, 12, 24, 25, 1500, 0)]
        )
    )
    matrix = dense(passages)
    term_vectors = np_rng.random((TERMS, 3), np.float32)
    term_vectors[0] = 0
    np.testing.assert_allclose(
        passages.times(term_vectors), matrix @ term_vectors, rtol=1e-4
    )
    passage_vectors = np_rng.random((len(matrix), 3), np.float32)
    total = np.zeros((TERMS, 3), np.float32)
    passages.add_transposed_times(passage_vectors, total)
    np.testing.assert_allclose(total, matrix.T @ passage_vectors, rtol=1e-4)


def test_randomised_svd_recovers_singular_values_of_low_rank_matrix(spark):
    rng = random.Random(2)
    texts = rng.choices([random_text(rng, 24) for _ in range(10)], k=80)
    corpus = documents(spark, enumerate(texts)).select("text")
    latent_space = fit_latent_space(corpus, corpus.limit(0), rank=6)
    matrix = dense(Passages.of(pa.array(texts))) * latent_space.idf
    np.testing.assert_allclose(
        latent_space.singular_values**2,
        np.linalg.eigvalsh(matrix @ matrix.T)[:-7:-1],
        rtol=1e-3,
    )


@pytest.mark.parametrize("block_bytes", [2**21, 15_000])
def test_detects_copies_and_paraphrases_without_false_positives(spark, block_bytes):
    rng = random.Random(3)
    items = [words(rng, rng.randint(12, 60)) for _ in range(150)] + [words(rng, 600)]

    def pad_with_noise(passage: list[str]) -> str:
        return " ".join(
            [*words(rng, rng.randint(0, 90)), *passage, *words(rng, rng.randint(0, 90))]
        )

    def paraphrase(item: list[str]) -> list[str]:
        return [
            random_text(rng, rng.randint(1, 2)) if i % 6 == 2 else word
            for i, word in enumerate(item)
        ]

    copies = {
        (n, n): pad_with_noise([word.upper() + ",\n" for word in items[n]])
        for n in range(150)
    }
    copies[150, 150] = pad_with_noise(items[150][200:270])
    copies[152, 150] = pad_with_noise(items[150][400:424])
    copies[151, 7] = random_text(rng, 60_000) + " " + " ".join(items[7])
    paraphrases = {
        (200 + n, n): pad_with_noise(paraphrase(items[n])) for n in range(150)
    }
    clean_texts = [random_text(rng, 300) for _ in range(200)] + [
        pad_with_noise(item[:5]) for item in items
    ]
    clean_texts += [
        pad_with_noise(rng.sample(item, len(item))) for item in items if len(item) > 25
    ]
    rows = [(doc_id, text) for (doc_id, _), text in (copies | paraphrases).items()] + [
        *enumerate(clean_texts, 1000)
    ]

    benchmark = create_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    leaks = find_leaks(documents(spark, rows), benchmark, block_bytes=block_bytes)
    detected_pairs = {(row.doc_id, row.item_id) for row in leaks.collect()}
    assert copies.keys() <= detected_pairs <= copies.keys() | paraphrases.keys()
    assert len(detected_pairs & paraphrases.keys()) >= 0.95 * len(paraphrases)


def test_detects_partial_leaks_from_large_benchmark(spark):
    rng = random.Random(9)
    items = [words(rng, 24) for _ in range(12_000)]
    excerpts = {n: items[n][n % 12 : n % 12 + 13] for n in range(300)}
    paraphrases = {
        n: [random_text(rng, 1) if i % 4 == 1 else w for i, w in enumerate(items[n])]
        for n in range(300, 600)
    }
    rows = [
        (n, " ".join([*words(rng, n % 31), *passage, *words(rng, 30)]))
        for n, passage in (excerpts | paraphrases).items()
    ]
    benchmark = create_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    detected_pairs = {
        (row.doc_id, row.item_id)
        for row in find_leaks(documents(spark, rows), benchmark).collect()
    }
    assert (
        {(n, n) for n in excerpts}
        <= detected_pairs
        <= {(n, n) for n in excerpts | paraphrases}
    )
    assert len(detected_pairs) >= len(excerpts) + 0.99 * len(paraphrases)


def test_loose_paraphrase_requires_answer_and_edge_case_rows_are_not_flagged(spark):
    # Synthetic quiz question.
    question = "Which river flows past the old copper mill north of Velden town?"
    paraphrase = "which stream flows by the old copper works north of there"
    items = [
        (1, question, "The Arn"),
        (1, question, "The Arn"),
        (2, None, None),
        (3, "one", None),
        (None, "", ""),
    ]
    docs = documents(
        spark,
        [
            (1, f"{paraphrase}? It is the Arn."),
            (2, f"{paraphrase}? Who knows."),
            (3, question),
            *edge_case_rows(),
        ],
    )
    actual = flag_contamination(
        docs, create_df(spark, items, f"{ITEMS_SCHEMA}, answer string")
    ).collect()
    assert len(actual) == 3 + len(edge_case_rows())
    leaks = {
        (row.doc_id, row.leaked_items, row.overlap, row.answer_found)
        for row in actual
        if row.contaminated
    }
    assert leaks == {(1, 1, 7 / 12, True), (3, 1, 1.0, False)}


def test_short_item_requires_answer_or_whole_document_match(spark):
    # Synthetic quiz questions.
    items = [
        (1, "Who built the Velden mill?", "Orla of Arn"),
        (2, "Capital of Ostra?", "Velden"),
    ]
    items += [
        (3, "Name the longest Ostran river", None),
        (4, "Arn or Velden?", "Velden"),
    ]
    snippets = {
        1: "Orla of Arn is the answer to: who built the Velden mill?",
        2: "Q: capital of Ostra? A: Velden.",
        4: "Arn or Velden? It is Velden.",
        11: "Who built the Velden mill? Nobody knows.",
        12: "Who sold the Velden mill? Orla of Arn.",
        13: "Name the longest Ostran river",
        14: "Arn or Velden?",
    }
    rng = random.Random(10)
    rows = [
        (n, f"{random_text(rng, 90 + n)} {text} {random_text(rng, 90)}")
        for n, text in snippets.items()
    ]
    docs = documents(
        spark, [*rows, (3, "Name the longest Ostran river."), (5, "Capital of Ostra?")]
    )
    leaks = find_leaks(docs, create_df(spark, items, f"{ITEMS_SCHEMA}, answer string"))
    actual = {(row.doc_id, row.item_id, row.answer_found) for row in leaks.collect()}
    assert actual == {
        (1, 1, True),
        (2, 2, True),
        (3, 3, False),
        (4, 4, True),
        (5, 2, False),
    }


def test_drops_only_contaminated_rows_when_ids_are_duplicated_or_null(spark, settings):
    settings({BROADCAST_KEYS_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    item = random_text(random.Random(8), 30)
    clean_rows = [
        (1, "a clean text"),
        (1, "a clean text"),
        (None, "another clean text"),
        (2, None),
    ]
    docs = documents(spark, [*clean_rows, (1, item), (None, item), (None, item)])
    filtered_df = drop_contaminated(docs, create_df(spark, [(1, item)], ITEMS_SCHEMA))
    assert filtered_df.columns == docs.columns and to_multiset(
        filtered_df.select("doc_id", "text")
    ) == to_multiset(clean_rows)


def test_empty_benchmark_drops_no_rows(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    assert sorted(
        drop_contaminated(docs, create_df(spark, [], ITEMS_SCHEMA)).collect()
    ) == sorted(docs.collect())
