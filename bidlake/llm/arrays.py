"""NumPy views of Arrow texts, and the hashing that tasks do on them.

Many short sequences are held as one flat array and its `offsets`: sequence i is
`values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_ROW_BYTES = 128
_ALL_BITS = np.uint64(2**64 - 1)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries, and their offsets. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `utf8`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a batch between its texts, about every `size` bytes, to bound working memory."""
    offsets = to_byte_buffers(texts)[1][:-1] + _ROW_BYTES * np.arange(len(texts))
    cuts = [0, *(np.flatnonzero(np.diff(offsets // size)) + 1).tolist(), len(texts)]
    return (texts[start:end] for start, end in zip(cuts, cuts[1:]))


def chunks(items: Iterable, size: int) -> Iterator[list]:
    items = iter(items)
    return iter(lambda: list(islice(items, size)), [])


def rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes."""
    held, held_bytes = [], 0
    for batch in batches:
        step = max(1, batch.num_rows * size // (4 * max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, step):
            held.append(batch.slice(start, step))
            held_bytes += held[-1].nbytes
            if held_bytes >= size:
                yield pa.concat_batches(held)
                held, held_bytes = [], 0
    if held:
        yield pa.concat_batches(held)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of the sequence that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start, of its length, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal neighbours."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 step: a bijection of 64-bit integers that looks random."""
    values = values + GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """At each position, the eight bytes from there on as one integer; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of all the bytes of each span. No span may be empty."""
    counts = (lengths + 7) // 8
    inside = 8 * ranges(0, counts)
    surplus = np.maximum(inside + 8 - np.repeat(lengths, counts), 0).astype(np.uint64)
    parts = uint64_windows(data)[np.repeat(starts, counts) + inside] & (
        _ALL_BITS >> (8 * surplus)
    )
    parts = splitmix64(splitmix64(parts) + inside.astype(np.uint64) + surplus)
    return np.add.reduceat(parts, lengths_to_offsets(counts)[:-1])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)


def word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of each run of bytes between ASCII white space, and the runs' offsets."""
    inside = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return starts, ends - starts, np.searchsorted(starts, offsets)


def sliding_argmin(ranks: np.ndarray, width: int) -> np.ndarray:
    """For each window of `width` ranks below 2**32, where its first least rank stands."""
    least = ranks.astype(np.uint64) << np.uint64(32) | np.arange(
        len(ranks), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return (least & np.uint64(2**32 - 1)).view(np.int64)
