"""Similarity digests from statistically improbable features.

Based on Roussev, "Data Fingerprinting with Similarity Digests" (2010):

1. Every 32-byte window is ranked by the rarity of its entropy. Windows of prose cluster around
   a typical entropy, so rarity is measured as the distance from that value.
2. Each span of 32 windows votes for its rarest. Windows with enough votes become features.
3. The features are inserted into a sequence of small Bloom filters, which form the digest.
4. Similarity is measured by how far two digests' bit overlap exceeds that expected by chance.

A sentence has too few such windows for two versions of it to share one, so short texts also get
features from 8-byte windows. Their sampling rate falls gradually with length to avoid a hard cutoff.

A digest depends only on its text, so digests are comparable across runs and corpora.
"""

from __future__ import annotations

import base64
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from bidlake.llm.arrays import (
    sliding_argmin,
    lengths_to_offsets,
    parent_indices,
    ranges,
    iter_slices,
    span_hashes,
    to_byte_buffers,
)
from bidlake.llm.frames import text_or_empty


class Scale(NamedTuple):
    """Feature selection parameters for one window size.

    A feature must be the rarest window in at least `min_votes` spans of `stretch` windows.
    `typical_entropy` is the most common entropy of a prose window of this size, in bits per byte.
    """

    window: int
    stretch: int
    min_votes: int
    typical_entropy: float


COARSE = Scale(window=32, stretch=32, min_votes=8, typical_entropy=3.6)
FINE = Scale(window=8, stretch=4, min_votes=1, typical_entropy=2.5)
# Text sizes in bytes between which the sampling rate of fine features falls from 1 to 0.
FINE_SIZES = (96, 320)
# Minimum entropy of a usable feature, in bits per byte.
MIN_ENTROPY = 1.0

FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
# An overlap is significant only if it is this many standard deviations above random overlap.
SIGNIFICANCE = 4.5

_FIXED_POINT_SCALE = 1 << 10
_INELIGIBLE_RANK = 1 << 30
_SLICE_BYTES = 1 << 18
_FILTER_BATCH_SIZE = 128


def window_entropies(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's entropy in integer units of `1 / (window * _FIXED_POINT_SCALE)` bits.

    Sliding the window by one byte changes only the counts of the outgoing and incoming bytes.
    The first window is computed by sliding in from an all-zero window.
    """
    padded = np.concatenate([np.zeros(window, np.uint8), data])
    outgoing_counts, incoming_counts = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, window):
        matches = (padded[distance:] == padded[:-distance]).view(np.uint8)
        outgoing_counts += matches[: len(data)]
        incoming_counts += matches[window - distance :]
    counts = np.arange(window + 1)
    gain = np.diff(
        np.rint(_FIXED_POINT_SCALE * counts * np.log2(np.maximum(counts, 1)))
    ).astype(np.int32)
    deltas = gain.take(outgoing_counts) - gain.take(incoming_counts)
    return np.cumsum(deltas, dtype=np.int32)[window - 1 :]


def select_features(data: np.ndarray, offsets: np.ndarray, scale: Scale) -> np.ndarray:
    """Return the start offsets of the features. Spans that cross a text boundary do not vote."""
    entropies = window_entropies(data, scale.window)
    factor = scale.window * _FIXED_POINT_SCALE
    rarity = np.abs(entropies - round(scale.typical_entropy * factor))
    ranks = np.where(
        entropies < round(MIN_ENTROPY * factor),
        _INELIGIBLE_RANK,
        _INELIGIBLE_RANK - 1 - rarity,
    )
    span_counts = np.maximum(np.diff(offsets) - scale.window - scale.stretch + 2, 0)
    votes = np.bincount(
        sliding_argmin(ranks, scale.stretch)[ranges(offsets[:-1], span_counts)]
    )
    selected = np.flatnonzero(votes >= scale.min_votes)
    return selected[ranks[selected] != _INELIGIBLE_RANK]


def _fine_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start offsets of the fine features in short texts, sampled by hash."""
    sizes = np.diff(offsets)
    sizes = np.where(sizes < FINE_SIZES[1], sizes, 0)
    positions = ranges(offsets[:-1], sizes)
    selected = select_features(data[positions], lengths_to_offsets(sizes), FINE)
    sample_rates = np.repeat(np.interp(sizes, FINE_SIZES, (1, 0)), sizes)[selected]
    draws = (
        span_hashes(data, positions[selected], np.full(len(selected), FINE.window))
        / 2.0**64
    )
    return positions[selected[draws <= sample_rates]]


def _feature_hashes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature hashes in order of appearance, and the count per text.

    If a text is too short or too low in entropy for coarse features, the full text is added as one.
    """
    coarse = select_features(data, offsets, COARSE)
    fine = _fine_features(data, offsets)
    sizes = np.diff(offsets)
    without_coarse = np.flatnonzero(
        (np.diff(np.searchsorted(coarse, offsets)) == 0) & (sizes > 0)
    )
    widths = np.repeat([COARSE.window, FINE.window], [len(coarse), len(fine)])
    lengths = np.concatenate([widths, sizes[without_coarse]])
    starts = np.concatenate([coarse, fine, offsets[without_coarse]])
    order = np.argsort(starts, kind="stable")
    hashes = span_hashes(data, starts[order], lengths[order])
    text_ids = np.searchsorted(offsets, starts[order], side="right") - 1
    first_indices = np.sort(
        np.unique(hashes + text_ids.astype(np.uint64), return_index=True)[1]
    )
    return hashes[first_indices], np.bincount(
        text_ids[first_indices], minlength=len(sizes)
    )


def compute_digests(texts: pa.Array) -> list[str]:
    """Return each text's sequence of Bloom filters, base64-encoded."""
    hashes, counts = _feature_hashes(*to_byte_buffers(texts))
    offsets = lengths_to_offsets(-(-counts // FEATURES_PER_FILTER))
    filter_ids = (
        offsets[parent_indices(lengths_to_offsets(counts))]
        + ranges(0, counts) // FEATURES_PER_FILTER
    )
    bits = np.zeros((offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[filter_ids, bit_indices] = True
    packed = np.packbits(bits, axis=1)
    return [
        base64.b64encode(packed[a:b].tobytes()).decode()
        for a, b in zip(offsets, offsets[1:])
    ]


def _shared_bits(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Estimate the bits set by common features for each pair of filters, corrected for chance."""
    first_bits = np.bitwise_count(first).sum(axis=1)[:, None]
    second_bits = np.bitwise_count(second).sum(axis=1)
    overlap = np.bitwise_count(first[:, None] & second).sum(axis=2)
    expected = first_bits * second_bits / FILTER_BITS
    maximum = np.minimum(first_bits, second_bits)
    stddev = np.sqrt(
        expected * (1 - first_bits / FILTER_BITS) * (1 - second_bits / FILTER_BITS)
    )
    is_significant = (overlap >= BITS_PER_FEATURE) & (
        overlap - expected > SIGNIFICANCE * stddev
    )
    return np.where(
        is_significant, maximum * (overlap - expected) / (maximum - expected), 0
    )


def likeness(first: str, second: str) -> float:
    """Return the fraction of both digests' set bits found in the other's best-matching filter."""
    if first == second or not first or not second:
        return float(first == second)
    first_filters, second_filters = (
        np.frombuffer(base64.b64decode(digest), np.uint64).reshape(
            -1, FILTER_BITS // 64
        )
        for digest in (first, second)
    )
    first_matched = np.zeros(len(first_filters))
    second_matched = np.zeros(len(second_filters))
    for row in range(0, len(first_filters), _FILTER_BATCH_SIZE):
        for column in range(0, len(second_filters), _FILTER_BATCH_SIZE):
            rows, columns = (
                slice(start, start + _FILTER_BATCH_SIZE) for start in (row, column)
            )
            shared = _shared_bits(first_filters[rows], second_filters[columns])
            first_matched[rows] = np.maximum(first_matched[rows], shared.max(axis=1))
            second_matched[columns] = np.maximum(
                second_matched[columns], shared.max(axis=0)
            )
    total_bits = (
        np.bitwise_count(first_filters).sum() + np.bitwise_count(second_filters).sum()
    )
    return min(float((first_matched.sum() + second_matched.sum()) / total_bits), 1.0)


def fingerprint(text: Column | str) -> Column:
    """Return the full text's digest, about a sixth of its size; empty for null or empty text."""

    @arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        chunks = iter_slices(texts, _SLICE_BYTES)
        return pa.array(
            (d for chunk in chunks for d in compute_digests(chunk)), pa.string()
        )

    return digest(text_or_empty(text))


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate the similarity of two texts from their digests, as a score from 0 to 1.

    Equal digests score 1. Null is treated as empty, which scores 0 against any non-empty digest.
    """

    @arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(likeness, left.to_pylist(), right.to_pylist()), pa.float64()
        )

    return compare(text_or_empty(first), text_or_empty(second))


def compare_versions(documents: DataFrame, *versions: str) -> DataFrame:
    """Add the `fingerprint` of each `text`, and compare it with other texts in the same row.

    For each name in `versions`, read `<name>_text` and add `<name>_fingerprint` and the
    similarity score `near_<name>`. Rows are processed independently, so there is no shuffle and
    duplicate rows get identical results.
    """
    digests = {f"{name}_fingerprint": fingerprint(f"{name}_text") for name in versions}
    scores = {
        f"near_{name}": fingerprint_similarity("fingerprint", f"{name}_fingerprint")
        for name in versions
    }
    return documents.withColumns(
        {"fingerprint": fingerprint("text"), **digests}
    ).withColumns(scores)
