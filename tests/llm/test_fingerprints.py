"""Tests for feature selection against a pure Python reference, and for digest similarity."""

from __future__ import annotations

import math
from collections import Counter
from statistics import mean
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from bidlake.llm import fingerprints
from bidlake.llm.arrays import to_byte_buffers
from bidlake.llm.fingerprints import (
    COARSE,
    FINE,
    compare_versions,
    compute_digests,
    likeness,
)
from tests.llm.corpus import make_documents_df, generate_text


def entropy(window: bytes) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


@pytest.mark.parametrize("scale", [COARSE, FINE])
def test_selects_features_by_entropy_rarity_votes(scale):
    width, vote_width, min_votes, typical_entropy = scale
    data, offsets = to_byte_buffers(
        pa.array([f"{generate_text(1, 150)} {'=' * 100} {generate_text(2, 50)}"])
    )
    entropies = fingerprints.window_entropies(data, width) / width / 1024
    windows = (data[i : i + width].tobytes() for i in range(len(data) - width + 1))
    assert entropies == pytest.approx(list(map(entropy, windows)), abs=0.001)

    rarity = [abs(value - typical_entropy) if value >= 1 else -1 for value in entropies]
    vote_windows = (
        range(i, i + vote_width) for i in range(len(rarity) - vote_width + 1)
    )
    votes = Counter(
        max(positions, key=rarity.__getitem__) for positions in vote_windows
    )
    expected = sorted(
        i for i, count in votes.items() if count >= min_votes and rarity[i] >= 0
    )
    assert fingerprints.select_features(data, offsets, scale).tolist() == expected


@given(st.lists(st.text(max_size=150), min_size=1, max_size=5))
def test_digest_is_independent_of_other_texts_in_batch(texts):
    assert compute_digests(pa.array(texts)) == [
        compute_digests(pa.array([text]))[0] for text in texts
    ]


@pytest.mark.parametrize("words", [400, 100_000])
@pytest.mark.parametrize("share", [0, 0.25, 0.5, 0.9, 1])
def test_similarity_approximates_fraction_of_shared_text(words, share):
    text = generate_text("text", words)
    other_text = generate_text("other", words)
    prefix_len = int(len(text) * share)
    left, right = compute_digests(
        pa.array([text, text[:prefix_len] + other_text[: len(text) - prefix_len]])
    )
    assert likeness(left, right) == pytest.approx(likeness(right, left))
    assert likeness(left, right) == pytest.approx(share, abs=0.08)


@pytest.mark.parametrize("size", [30, 60, 100, 200])
def test_half_rewritten_short_texts_score_higher_than_unrelated_texts(size):
    texts = [generate_text(n, 100, ascii_lowercase)[:size] for n in range(100)]
    other_texts = [*texts[1:], texts[0]]
    edited_texts = [
        text[: size // 2] + other[: size // 2]
        for text, other in zip(texts, other_texts)
    ]
    original, edited, unrelated = (
        compute_digests(pa.array(batch)) for batch in (texts, edited_texts, other_texts)
    )
    assert min(map(likeness, original, edited)) > max(
        map(likeness, original, unrelated)
    )
    assert 0.25 < mean(map(likeness, original, edited)) < 0.55


def test_appending_one_byte_keeps_similarity_high_across_lengths():
    text = generate_text("growing", 200, ascii_lowercase)
    prefix_digests = compute_digests(pa.array([text[:size] for size in range(40, 400)]))
    assert min(map(likeness, prefix_digests, prefix_digests[1:])) > 0.8


def test_edge_case_texts_have_well_defined_digests(spark):
    cases = {
        (None, None): 1,
        (None, ""): 1,
        ("", "a"): 0,
        ("a", "a"): 1,
        ("a", "b"): 0,
        ("a" * 5000, "a" * 5000): 1,
        ("a" * 5000, "b" * 5000): 0,
    }
    df = make_documents_df(
        spark, [(None, *pair) for pair in cases] * 2, "other_text string"
    )
    rows = compare_versions(df, "other").collect()
    assert Counter((row.text, row.other_text, row.near_other) for row in rows) == {
        (*pair, similarity): 2 for pair, similarity in cases.items()
    }
    assert all(bool(row.fingerprint) == bool(row.text) for row in rows)
