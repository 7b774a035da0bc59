"""Similarity configuration and text signatures for locality-sensitive hashing (LSH)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, concat, lit, xxhash64

from bidlake.llm.arrays import from_byte_buffers, lengths_to_offsets, iter_slices
from bidlake.llm.frames import eight_bytes
from bidlake.llm.shingles import ShingleSets
from bidlake.llm.superminhash import compute_band_buckets, signatures

_SLICE_BYTES = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their sets of `shingles` of the given `width` have a Jaccard similarity of at
    least `percent`%. A pair with similarity s is missed with probability about
    (1 - s ** rows) ** bands. A block holds about `block_bytes` of text, up to roughly
    `block_texts` texts.
    """

    shingles: Callable[[pa.Array, int], ShingleSets]
    width: int
    percent: int
    bands: int
    rows: int
    block_texts: int = 512
    block_bytes: int = 1 << 20

    def sets(self, texts: pa.Array) -> Iterator[ShingleSets]:
        return (
            self.shingles(text_slice, self.width)
            for text_slice in iter_slices(texts, _SLICE_BYTES)
        )


def text_tag() -> Column:
    return xxhash64("text").alias("tag")


def text_digest() -> Column:
    hashes = (xxhash64(lit(seed), "text") for seed in (1, 2))
    return concat(*map(eight_bytes, hashes)).alias("digest")


def compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace each `text` with its `tag`, `digest`, `n_shingles` and `buckets`.

    The 128-bit digest identifies the text. The buckets are packed 64-bit integers, one per LSH
    band; a text without shingles has no buckets.
    """
    bands = config.bands

    def compute_buckets(shingle_sets: ShingleSets) -> pa.Array:
        sizes = np.diff(shingle_sets.offsets)
        buckets = compute_band_buckets(
            signatures(shingle_sets, bands * config.rows)[sizes > 0], bands
        )
        packed = from_byte_buffers(
            buckets, lengths_to_offsets((sizes > 0) * bands * buckets.itemsize)
        )
        return pa.StructArray.from_arrays(
            [pa.array(sizes), packed], ["n_shingles", "buckets"]
        )

    @arrow_udf("n_shingles long, buckets binary")
    def signature(batch: pa.Array) -> pa.Array:
        # Sort by length: similar-sized sets need about the same number of SuperMinHash iterations.
        order = np.argsort(pc.binary_length(batch))
        chunks = [
            compute_buckets(shingle_sets)
            for shingle_sets in config.sets(batch.take(order))
        ]
        return pa.concat_arrays(chunks).take(np.argsort(order))

    with_signatures = texts.select(
        "*", text_tag(), text_digest(), signature("text").alias("signature")
    )
    return with_signatures.select("*", "signature.*").drop("text", "signature")
