"""Tests that chunks preserve the tokenizer's token IDs and distributed packing is as efficient as sequential packing."""

import bisect
import random
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, create_df, edge_case_rows, random_text
from tests.support.compare import to_multiset
from tieout.llm import tokens
from tieout.llm.packing import best_fit, packed_sequences
from tieout.llm.tokens import CachingEncoder, tokenize_and_split, tokenizer_file
from tieout.operators.skew import TASK_ROWS_SETTING

WORD_TOKENIZER = "word_bpe_49k.json"
PIECES_SCHEMA = "name bigint, length bigint"
FRAGMENTS = [
    *"aB'sΣİ1 \t\n\x0b\x1c\x85\u00a0\u0301.東🙂",
    "<|endoftext|>",
    "'ll",
    "hello",
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def both(request):
    tokenizer = Tokenizer.from_file(tokenizer_file(request.param))
    return tokenizer, CachingEncoder(tokenizer.to_str())


def assert_same_ids(
    tokenizer: Tokenizer, encoder: CachingEncoder, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts))
    for index, text in enumerate(texts):
        assert (
            ids[offsets[index] : offsets[index + 1]].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_caching_encoder_matches_tokenizer(both, texts):
    assert_same_ids(*both, texts)


def test_caching_encoder_handles_full_cache(both, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 0)
    for seed in range(2):
        assert_same_ids(*both, ["hello " + random_text(random.Random(seed), 5000)])


def test_chunks_and_sequences_contain_each_token_exactly_once(spark):
    path = tokenizer_file(WORD_TOKENIZER)
    rows = [*edge_case_rows(3000), (1, "a " * 63), (2, "a " * 64)]
    tokenizer, chunks = Tokenizer.from_file(path), []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        chunks += [
            (doc_id, start, tuple(ids[start : start + 64]))
            for start in range(0, len(ids), 64)
        ]
    docs_df = documents(spark, rows)
    assert to_multiset(tokenize_and_split(docs_df, path, 64, 1)) == to_multiset(
        [
            (
                n,
                start // 64,
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
            for n, start, ids in chunks
        ]
    )

    unpacked = Counter()
    for row in packed_sequences(docs_df, path, 64, 1).collect():
        assert len(row.ids) <= 64
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        ):
            unpacked[doc_id, tuple(row.ids[start:end])] += 1
    assert unpacked == Counter((doc_id, ids) for doc_id, _, ids in chunks)


def sequential_best_fit(lengths: list[int], capacity: int) -> int:
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_capacities, length)
        bisect.insort(
            free_capacities,
            (free_capacities.pop(index) if index < len(free_capacities) else capacity)
            - length,
        )
    return len(free_capacities)


def collect_sequences(rows: list, capacity: int) -> list[list[int]]:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id]) <= capacity - row.length
        sequences[row.sequence_id].append(row.length)
    return sorted(sequences.values())


def test_best_fit_picks_tightest_bin_and_falls_back_on_conflict(spark):
    packed_rows = best_fit(
        create_df(spark, enumerate([90, 70, 65, 55, 45, 30, 29, 10]), PIECES_SCHEMA),
        100,
    ).collect()
    assert collect_sequences(packed_rows, 100) == [
        [55, 45],
        [65, 29],
        [70, 30],
        [90, 10],
    ]


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: min(512, 1 + int(rng.lognormvariate(4.6, 1))),
        lambda rng: rng.choice([180, rng.randint(1, 512)]),
        lambda rng: 1,
        lambda rng: 171,
    ],
    ids=["like prose", "one frequent length", "tiny", "just over a third"],
)
def test_packing_preserves_chunks_and_approximates_sequential_best_fit(spark, draw):
    rng = random.Random(1)
    chunks = [(None if n % 50 == 0 else n % 900, draw(rng)) for n in range(1500)]
    packed_rows = best_fit(create_df(spark, chunks, PIECES_SCHEMA), 512).collect()
    assert to_multiset([row[:2] for row in packed_rows]) == to_multiset(chunks)
    assert len(collect_sequences(packed_rows, 512)) <= 1.005 * sequential_best_fit(
        [length for _, length in chunks], 512
    )


def test_packing_is_independent_of_partitioning(spark, request):
    rng = random.Random(2)
    chunks_df = create_df(
        spark,
        [(n, rng.choice([40, rng.randint(20, 100)])) for n in range(300)],
        PIECES_SCHEMA,
    )
    single_range_result = to_multiset(best_fit(chunks_df, 100))
    request.getfixturevalue("settings")({TASK_ROWS_SETTING: 25})
    assert to_multiset(best_fit(chunks_df.repartition(5), 100)) == single_range_result


def test_best_fit_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 lengths"):
        best_fit(create_df(spark, enumerate([5, 0, 11, None]), PIECES_SCHEMA), 10)
