"""Front coding and longest common prefix (LCP) aware merging of sorted suffix runs.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any

import pyarrow as pa

# Suffix bytes, left context (the preceding bytes), doc_id, text_hash and start position.
Suffix = tuple[bytes, bytes, int | None, int, int]
# The LCP length with the previous suffix in sorted order, and the suffix itself.
Entry = tuple[int, Suffix]

_RUN_SCHEMA = pa.schema(
    {
        "shared": pa.int32(),
        "tail": pa.binary(),
        "before": pa.binary(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "position": pa.int32(),
    }
)
_EXHAUSTED: tuple[int, Any] = (-1, None)


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the LCP length, assuming that the first `known` bytes already match."""
    end = min(len(first), len(second))
    if known >= end or first[known] != second[known]:
        return known
    diff_bits = int.from_bytes(first[known:end]) ^ int.from_bytes(second[known:end])
    return end - (diff_bits.bit_length() + 7) // 8


def pack_run(suffixes: Sequence[Suffix]) -> bytes:
    """Front-code and compress sorted suffixes, omitting the prefix each shares with the previous."""
    texts, *other_columns = zip(*suffixes)
    lcps = [0, *map(common_prefix, texts, texts[1:])]
    tails = [text[lcp:] for text, lcp in zip(texts, lcps)]
    serialized = pa.record_batch(
        [lcps, tails, *other_columns], schema=_RUN_SCHEMA
    ).serialize()
    return serialized.size.to_bytes(8) + pa.compress(serialized, "zstd", asbytes=True)


def unpack_run(packed: bytes) -> Iterator[Entry]:
    serialized = pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd")
    run = pa.ipc.read_record_batch(serialized, _RUN_SCHEMA)
    text = b""
    del packed
    for start in range(0, run.num_rows, 256):
        columns = run.slice(start, 256).to_pydict().values()
        for lcp, tail, left_context, doc_id, text_hash, position in zip(*columns):
            text = text[:lcp] + tail
            yield lcp, (text, left_context, doc_id, text_hash, position)


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs with an LCP-aware loser tree.

    Each node stores the losing run, and `lcps` holds the LCP length between that run's head and the
    winner's. Along the path of the last emitted suffix, all of these lengths are relative to that
    suffix, so the head with the longer LCP sorts first. Bytes are compared only on a tie, and only
    past the known prefix.
    """
    if not runs:
        return
    lcps, heads = map(list, zip(*(next(run, _EXHAUSTED) for run in runs)))

    def compare_heads(first: int, second: int) -> tuple[int, int]:
        """Compare the heads of two runs and return the (winner, loser) run indices."""
        lcp = lcps[first]
        if lcp != lcps[second] or lcp < 0:
            return (first, second) if lcp > lcps[second] else (second, first)
        first_text = heads[first][0]
        second_text = heads[second][0]
        lcp = common_prefix(first_text, second_text, lcp)
        if first_text[lcp : lcp + 1] > second_text[lcp : lcp + 1]:
            first, second = second, first
        lcps[second] = lcp
        return first, second

    num_runs = len(runs)
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    winner = winners[1]
    while lcps[winner] >= 0:
        yield lcps[winner], heads[winner]
        lcps[winner], heads[winner] = next(runs[winner], _EXHAUSTED)
        node = num_runs + winner
        while node := node // 2:
            if lcps[winner] <= lcps[losers[node]]:
                winner, losers[node] = compare_heads(winner, losers[node])
