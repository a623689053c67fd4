"""Tests that the vectorized word operations match plain Python string handling."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tieout.llm.frames import slice_batches
from tieout.llm.words import Runs, normalize_texts, split_words

TEXTS = st.lists(
    st.text("abAB1 \t\n\x0b\x1c\x00.,É\u00a0🙂", max_size=40), min_size=1, max_size=6
)


def make_sliced_array(texts: list[str]) -> pa.Array:
    return pa.array(["before", *texts, "after"]).slice(1, len(texts))


@settings(deadline=None)
@given(TEXTS)
def test_splitting_and_normalization_use_ascii_whitespace(texts):
    data, offsets = normalize_texts(make_sliced_array(texts))
    words, word_offsets = split_words(make_sliced_array(texts))
    for index, text in enumerate(texts):
        expected = text.encode().split()
        assert data[offsets[index] : offsets[index + 1]].tobytes() == b"".join(
            w.lower() + b" " for w in expected
        )
        assert words.to_pylist()[word_offsets[index] : word_offsets[index + 1]] == [
            w.decode() for w in expected
        ]


@settings(deadline=None)
@given(TEXTS)
def test_hashes_match_if_and_only_if_words_are_equal(texts):
    texts = [*texts, "a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8]
    runs = Runs.find(make_sliced_array(texts))
    expected = [re.findall(rb"[0-9A-Za-z\x80-\xff]+", text.encode()) for text in texts]
    assert np.diff(runs.offsets).tolist() == list(map(len, expected))
    all_words = [word for words in expected for word in words]
    hashes = runs.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_slice_batches_preserves_rows():
    batch = pa.record_batch({"text": ["a" * size for size in (0, 5, 100, 3, 3, 3, 0)]})
    slices = list(slice_batches(iter([batch, batch.slice(0, 0)]), text_bytes=8))
    assert len(slices) > 2
    assert pa.Table.from_batches(slices).to_pylist() == batch.to_pylist()
