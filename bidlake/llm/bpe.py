"""Byte-level byte-pair encoding (BPE) and decoding with a given table of merge ranks.

Text is pre-tokenized into pieces with a regex. The distinct pieces in a batch are bucketed by
length, and each bucket becomes a padded matrix with one row of token ids per piece. Each vectorized
step merges the leftmost lowest-rank pair in every row and shifts the remaining tokens left; rows
with no mergeable pair are removed. Encoding and decoding are column expressions, so neither
requires a shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from bidlake.llm.arrays import (
    GOLDEN_GAMMA,
    from_byte_buffers,
    lengths_to_offsets,
    ranges,
    iter_slices,
    to_byte_buffers,
)
from bidlake.llm.frames import valid_utf8_text, with_fields

# Standard byte-level pre-tokenization: contractions, letters, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Merging a row is quadratic in its width, so longer pieces use an equivalent heap-based merge.
MAX_ROW_WIDTH = 256

_NO_RANK = np.iinfo(np.int32).max
_PADDING = -1


class PairRanks:
    """A linear-probing hash table that maps a pair of token ids to the merged token's rank."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        ids = {token: rank for rank, token in enumerate(tokens)}
        splits = [
            (ids[token[:pos]], ids[token[pos:]], rank)
            for token, rank in ids.items()
            for pos in range(1, len(token))
            if token[:pos] in ids and token[pos:] in ids
        ]
        left, right, ranks = np.array(splits, np.int32).reshape(-1, 3).T
        self._bits = len(splits).bit_length() + 2
        self._keys = np.zeros(1 << self._bits, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        keys, slots = self._hashed(left, right)
        while len(keys):
            is_free = self._ranks[slots] == _NO_RANK
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = self._next(slots[~inserted])

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._hashed(left.ravel(), right.ravel())
        ranks = self._ranks[slots]
        collisions = np.flatnonzero((ranks != _NO_RANK) & (self._keys[slots] != keys))
        while len(collisions):
            slots[collisions] = probed = self._next(slots[collisions])
            ranks[collisions] = self._ranks[probed]
            collisions = collisions[
                (ranks[collisions] != _NO_RANK)
                & (self._keys[probed] != keys[collisions])
            ]
        return ranks.reshape(left.shape)


class Vocabulary:
    """A BPE vocabulary whose token ids are their ranks. Every single byte must be a token."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN) -> None:
        self._ids = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([value]) not in self._ids for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._byte_ids = np.array(
            [self._ids[bytes([value])] for value in range(256)], np.int32
        )
        self._tokens = pa.array(tokens, pa.large_binary())
        self._pair_ranks = PairRanks(tokens)
        self._pattern = regex.compile(pattern)

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one base64 token and rank per line, by default from TOKENIZER_DIR.

        The file is only needed on the driver.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        lines = (
            line.split() for line in file.read_bytes().splitlines() if line.strip()
        )
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls([tokens.get(rank, b"") for rank in range(max(tokens) + 1)], pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        matches = [self._pattern.findall(text) for text in texts.to_pylist()]
        pieces = pa.array(
            list(chain.from_iterable(matches)), pa.large_binary()
        ).dictionary_encode()
        ids, starts, counts = self._encode_pieces(pieces.dictionary)
        indices = pieces.indices.to_numpy()
        offsets = lengths_to_offsets(counts[indices])[
            lengths_to_offsets(np.array([len(m) for m in matches]))
        ]
        return pa.ListArray.from_arrays(
            offsets, ids[ranges(starts[indices], counts[indices])]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        data, token_offsets = to_byte_buffers(self._tokens.take(id_lists.flatten()))
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        return from_byte_buffers(data, token_offsets[lengths_to_offsets(counts)])

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each piece's start offset and token count.

        Each piece's token ids overwrite its byte ids in place.
        """
        data, offsets = to_byte_buffers(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        counts = np.ones(len(pieces), np.int64)
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]

        widths = np.where(
            vocab_ids >= 0, 0, 1 << np.ceil(np.log2(lengths)).astype(np.int64)
        )
        for width in np.unique(widths[(widths > 0) & (widths <= MAX_ROW_WIDTH)]):
            bucket = np.flatnonzero(widths == width)
            columns = np.arange(width + 1)
            rows = np.full((len(bucket), width + 1), _PADDING, np.int32)
            rows[columns < lengths[bucket, None]] = ids[
                ranges(starts[bucket], lengths[bucket])
            ]
            rows = self._merge_rows(rows)
            counts[bucket] = (rows != _PADDING).sum(axis=1)
            ids[ranges(starts[bucket], counts[bucket])] = rows[rows != _PADDING]
        for piece_idx in np.flatnonzero(widths > MAX_ROW_WIDTH):
            merged = self._merge_long(pieces[piece_idx].as_py())
            counts[piece_idx] = len(merged)
            ids[starts[piece_idx] : starts[piece_idx] + len(merged)] = merged
        return ids, starts, counts

    def _merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row until none remain. The last column must be all padding."""
        merged = np.full_like(rows, _PADDING)
        orig_idx = np.arange(len(rows))
        ranks = self._pair_ranks(rows[:, :-1], rows[:, 1:])
        while True:
            pos = ranks.argmin(axis=1)
            token = ranks[np.arange(len(rows)), pos]
            active = token != _NO_RANK
            merged[orig_idx[~active], : rows.shape[1]] = rows[~active]
            if not active.any():
                return merged
            orig_idx, rows, ranks, pos, token = (
                x[active] for x in (orig_idx, rows, ranks, pos, token)
            )
            prefix_mask = np.arange(ranks.shape[1]) < pos[:, None]
            rows = np.where(prefix_mask, rows[:, :-1], rows[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            row_idx = np.arange(len(rows))
            rows_with_prev = np.flatnonzero(pos)
            rows[row_idx, pos] = token
            ranks[row_idx, pos] = self._pair_ranks(token, rows[row_idx, pos + 1])
            prev_idx = rows_with_prev, pos[rows_with_prev] - 1
            ranks[prev_idx] = self._pair_ranks(rows[prev_idx], token[rows_with_prev])

    def _merge_long(self, piece: bytes) -> list[int]:
        start_to_end = {start: start + 1 for start in range(len(piece))}
        end_to_start = {end: start for start, end in start_to_end.items()}
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(boundary: int) -> None:
            if boundary in end_to_start and boundary in start_to_end:
                start = end_to_start[boundary]
                end = start_to_end[boundary]
                if (rank := self._ids.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, boundary, end))

        for boundary in range(1, len(piece)):
            push_candidate(boundary)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if (
                start_to_end.get(start) == boundary
                and start_to_end.get(boundary) == end
            ):
                del start_to_end[boundary], end_to_start[boundary]
                start_to_end[start], end_to_start[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [self._ids[piece[start:end]] for start, end in start_to_end.items()]


def with_token_ids(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `token_ids` column encoding the full `text`. Null or empty text yields no tokens.

    There are no special tokens. Rows are encoded independently, so duplicates get identical ids.
    """

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            vocabulary.encode(texts)
            for batch in batches
            for texts in iter_slices(batch)
        )

    # Catalyst would inline a deterministic UDF at each downstream use and encode repeatedly.
    return documents.withColumn(
        "token_ids", encode.asNondeterministic()(valid_utf8_text())
    )


def with_decoded(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column.

    A null list or id yields no bytes, and an out-of-vocabulary id raises an error. The result is
    binary because a truncated list may end in the middle of a multi-byte character.
    """

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        starts = range(0, max(len(id_lists), 1), 256)
        return pa.concat_arrays(
            [vocabulary.decode(id_lists.slice(start, 256)) for start in starts]
        )

    return df.withColumn("decoded", decode("token_ids"))


def _sha256(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(offsets, offsets[1:])
    )


def with_round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like `with_token_ids`, but also add `n_tokens` and checksums for round-trip verification.

    `ids_sha256` hashes the ids as little-endian unsigned 32-bit integers, and `decoded_sha256`
    hashes the decoded bytes. One UDF encodes and decodes, so a task needs only one Python worker.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        columns = {
            "token_ids": ids,
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": _sha256(
                ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            ),
            "decoded_sha256": _sha256(*to_byte_buffers(vocabulary.decode(ids))),
        }
        return pa.record_batch(columns).to_struct_array()

    @arrow_udf(
        "token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            encode_and_decode(texts)
            for batch in batches
            for texts in iter_slices(batch)
        )

    return with_fields(documents, round_trip.asNondeterministic()(valid_utf8_text()))
