"""Brute-force reference implementations of the operators in pure Python."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Sequence
from itertools import combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(tokens: Sequence, width: int) -> set:
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else ()
    return {tokens[start : start + width] for start in starts}


def word_set(text: str | None) -> set:
    return shingle_set(tuple(words((text or "").translate(_LOWER))), 5)


def cluster_representatives(sets: Sequence[set], threshold_pct: int) -> list[int]:
    """Link sets by Jaccard similarity and return the lowest index in each set's component."""
    labels = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[i]) + len(sets[j]) - overlap
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def repeated_spans(texts: Sequence[bytes], length: int) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by windows that occur more than once."""
    counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    spans = []
    for text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        runs = (
            list(run)
            for masked, run in groupby(range(len(text)), mask.__getitem__)
            if masked
        )
        spans.append([(run[0], run[-1] + 1) for run in runs])
    return spans


def remove_spans(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text
