"""Build shingle sets from full texts. Each shingle is stored as a 64-bit hash."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bidlake.llm.arrays import (
    GOLDEN_GAMMA,
    lower_ascii,
    lengths_to_offsets,
    ranges,
    run_starts,
    splitmix64,
    span_hashes,
    to_byte_buffers,
    word_spans,
)


class ShingleSets(NamedTuple):
    """The distinct shingle `hashes` of each text in a batch, delimited by `offsets`."""

    hashes: np.ndarray
    offsets: np.ndarray

    def each(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [self.hashes[start:end] for start, end in zip(bounds, bounds[1:])]


def _shingle_sets(tokens: np.ndarray, offsets: np.ndarray, width: int) -> ShingleSets:
    """Hash and deduplicate each text's n-grams of `width` tokens. A shorter sequence forms one shingle."""
    lengths = np.diff(offsets)
    rolling_hashes = np.append(tokens, np.zeros(width, np.uint64))
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        rolling_hashes = (
            rolling_hashes[:-step] * pow(int(GOLDEN_GAMMA), window_size, 2**64)
            + rolling_hashes[step:]
        )
        window_size += step
    short_rows = np.flatnonzero((lengths > 0) & (lengths < width))
    positions = ranges(0, lengths[short_rows]).astype(np.uint64)
    token_hashes = splitmix64(
        splitmix64(tokens[ranges(offsets[short_rows], lengths[short_rows])]) + positions
    )
    rolling_hashes[offsets[short_rows]] = np.add.reduceat(
        token_hashes, lengths_to_offsets(lengths[short_rows])[:-1]
    )

    counts = np.maximum(lengths - width + 1, lengths > 0)
    cross_boundary_indices = ranges(offsets[:-1] + counts, lengths - counts)
    shingles = ShingleSets(
        np.delete(rolling_hashes[: len(tokens)], cross_boundary_indices),
        lengths_to_offsets(counts),
    )
    for hashes in shingles.each():
        hashes.sort()
    is_first_occurrence = run_starts(shingles.hashes)
    is_first_occurrence[shingles.offsets[:-1][counts > 0]] = True
    duplicates_before = np.searchsorted(
        np.flatnonzero(~is_first_occurrence), shingles.offsets
    )
    return ShingleSets(
        shingles.hashes[is_first_occurrence], shingles.offsets - duplicates_before
    )


def word_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Return hashed word n-grams, splitting on ASCII whitespace and lowercasing ASCII letters."""
    data, offsets = to_byte_buffers(texts)
    starts, lengths, word_offsets = word_spans(data, offsets)
    return _shingle_sets(
        span_hashes(lower_ascii(data), starts, lengths), word_offsets, width
    )


def character_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Return hashed code point n-grams, after stripping surrounding whitespace and lowercasing."""
    normalised = [text.strip().lower() for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(normalised).encode("utf-32-le"), "<u4")
    return _shingle_sets(
        code_points, lengths_to_offsets(np.array(list(map(len, normalised)))), width
    )
