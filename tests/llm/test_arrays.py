"""Tests for the array helpers against pure Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from bidlake.llm import arrays
from bidlake.llm.shingles import character_shingles, word_shingles
from tests.llm import brute_force

TEXTS = st.lists(
    st.text("abAB é\0\t\n\x0b\x1c\xa0", max_size=40), min_size=1, max_size=6
)


@given(TEXTS)
def test_word_spans_do_not_cross_text_boundaries(texts):
    data, offsets = arrays.to_byte_buffers(pa.array(["left out", *texts])[1:])
    starts, lengths, bounds = arrays.word_spans(data, offsets)
    words = [
        data[start:][:length].tobytes().decode()
        for start, length in zip(starts, lengths)
    ]
    assert [words[a:b] for a, b in zip(bounds, bounds[1:])] == list(
        map(brute_force.words, texts)
    )


@given(st.lists(st.text("a\0", min_size=1, max_size=20), min_size=1))
def test_span_hashes_match_only_for_equal_spans(texts):
    data, offsets = arrays.to_byte_buffers(pa.array(texts))
    hashes = arrays.span_hashes(data, offsets[:-1], np.diff(offsets))
    assert len(set(hashes)) == len(set(zip(hashes, texts))) == len(set(texts))


@given(st.lists(st.integers(0, 3), max_size=30), st.integers(1, 12))
def test_sliding_argmin_returns_first_index_on_ties(ranks, width):
    windows = (ranks[start : start + width] for start in range(len(ranks) - width + 1))
    expected = [
        start + window.index(min(window)) for start, window in enumerate(windows)
    ]
    assert arrays.sliding_argmin(np.array(ranks, int), width).tolist() == expected


def test_slicing_and_rebatching_preserve_data():
    texts = pa.array(["x" * size for size in (0, 5000, 3, 0, 900, 900, 900)] * 5)
    slices = list(arrays.iter_slices(texts, 2000))
    assert (
        pa.concat_arrays(slices) == texts
        and max(chunk.nbytes for chunk in slices) < 7000
    )
    batches = [pa.record_batch({"text": texts})] * 3
    rebatched = list(arrays.rebatch(batches, 20_000))
    assert (
        pa.concat_batches(rebatched) == pa.concat_batches(batches)
        and len(rebatched) > 3
    )


def _expected_intersection_sizes(sets: list[set]) -> list[list[int]]:
    return [[len(left & right) for right in sets] for left in sets]


@given(TEXTS)
def test_hashed_shingles_preserve_set_and_intersection_sizes(texts):
    for actual, expected in (
        (word_shingles(pa.array(texts), 5), list(map(brute_force.word_set, texts))),
        (
            character_shingles(pa.array(texts), 7),
            [brute_force.shingle_set(text.strip().lower(), 7) for text in texts],
        ),
    ):
        assert np.diff(actual.offsets).tolist() == list(map(len, expected))
        assert _expected_intersection_sizes(
            list(map(set, actual.each()))
        ) == _expected_intersection_sizes(expected)
