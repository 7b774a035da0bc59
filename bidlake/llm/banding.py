"""Group texts into cells (candidate groups for comparison) based on their LSH band buckets.

Each text is identified by its `tag`, a 64-bit hash, so exact duplicates are treated as one text.
A hash collision only causes extra comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, explode, struct

from bidlake.llm.arrays import from_byte_buffers, rebatch, run_starts, to_byte_buffers
from bidlake.llm.frames import settled, shuffle_partitions
from bidlake.operators.joins import lookup_join

ENTRIES_PER_TASK = 2_000_000

_CHUNK_BYTES = 8 << 20
_ENTRY_COLUMNS = ["bucket", "tag"]
_PACKET_SCHEMA = "shard int, is_shared boolean, buckets binary, tags binary"


def _unpack_int64(packed: pa.Array) -> np.ndarray:
    return to_byte_buffers(packed)[0].view(np.int64)


def _repeated_bucket_indices(buckets: np.ndarray, min_count: int) -> np.ndarray:
    """Return the indices of buckets that occur at least `min_count` times, sorted by bucket."""
    sorted_buckets = np.sort(buckets)
    shifted = sorted_buckets[min_count - 1 :]
    frequent = pa.array(shifted[shifted == sorted_buckets[: len(shifted)]])
    indices = np.flatnonzero(pc.is_in(buckets, frequent))
    return indices[np.argsort(buckets[indices])]


def _build_packets(
    buckets: np.ndarray, tags: np.ndarray, is_shared: bool, num_shards: int
) -> pa.RecordBatch:
    """Pack entries into one row per shard, partitioned by tag if `is_shared`, else by bucket."""
    shard_ids = (((tags if is_shared else buckets) >> 32) + 2**31) * num_shards >> 32
    order = np.argsort(shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable")
    shard_ids = shard_ids[order]
    buckets = buckets[order]
    tags = tags[order]
    starts = np.flatnonzero(run_starts(shard_ids))
    offsets = np.append(starts, len(shard_ids)) * tags.itemsize
    return pa.record_batch(
        {
            "shard": shard_ids[starts].astype(np.int32),
            "is_shared": np.full(len(starts), is_shared),
            "buckets": from_byte_buffers(buckets, offsets),
            "tags": from_byte_buffers(tags, offsets),
        }
    )


def _shard_entries(
    signatures: pa.RecordBatch, num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Partition up to two entries per bucket by bucket, and the rest by tag.

    Two entries are enough to detect a shared bucket. The rest need no check, and partitioning them
    by tag avoids skew even if one bucket contains a third of all texts.
    """
    signatures = signatures.take(np.unique(signatures["tag"], return_index=True)[1])
    buckets = _unpack_int64(signatures["buckets"])
    tags = np.repeat(signatures["tag"].to_numpy(), len(buckets) // signatures.num_rows)
    repeated_idx = _repeated_bucket_indices(buckets, 3)
    excess_idx = repeated_idx[2:][
        buckets[repeated_idx[2:]] == buckets[repeated_idx[:-2]]
    ]
    yield _build_packets(
        np.delete(buckets, excess_idx), np.delete(tags, excess_idx), False, num_shards
    )
    yield _build_packets(buckets[excess_idx], tags[excess_idx], True, num_shards)


def _filter_shared_buckets(
    packets: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def unpack_entries(rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            [_unpack_int64(rows["buckets"]), _unpack_int64(rows["tags"])],
            _ENTRY_COLUMNS,
        )

    buffered = []
    for batch in packets:
        yield unpack_entries(batch.filter(batch["is_shared"]))
        buffered.append(unpack_entries(batch.filter(pc.invert(batch["is_shared"]))))
    if buffered:
        buckets, tags = (
            column.to_numpy() for column in pa.concat_batches(buffered).columns
        )
        buffered.clear()
        indices = _repeated_bucket_indices(buckets, 2)
        indices = indices[np.lexsort((tags[indices], buckets[indices]))]
        indices = indices[run_starts(buckets[indices]) | run_starts(tags[indices])]
        indices = indices[_repeated_bucket_indices(buckets[indices], 2)]
        yield pa.record_batch({"bucket": buckets[indices], "tag": tags[indices]})


def find_shared_buckets(signatures: DataFrame, num_bands: int) -> DataFrame:
    """Return each `tag` with the `buckets` it shares with at least one other tag.

    Each input tag has one bucket per band. Nearly all buckets are singletons. They are filtered
    out in packed arrays, because one row per entry would cost several times the rest of the job.
    """
    min_shards = signatures.count() * num_bands // ENTRIES_PER_TASK + 1
    num_shards = max(min_shards, shuffle_partitions(signatures.sparkSession))

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, _CHUNK_BYTES):
            yield from _shard_entries(chunk, num_shards)

    shared = (
        signatures.select("tag", "buckets")
        .mapInArrow(shard_batches, _PACKET_SCHEMA)
        .repartitionById(num_shards, "shard")
        .mapInArrow(_filter_shared_buckets, "bucket long, tag long")
    )
    return settled(
        shared.groupBy("tag").agg(collect_set("bucket").alias("buckets")), "buckets"
    )


def assign_cells(shared_buckets: DataFrame) -> DataFrame:
    """Assign `cells` to each `tag` so that any two tags in the same bucket share a cell.

    A bucket's pivot is its most central text, the one with the largest total bucket size. Buckets
    with the same pivot form a cell, identified by the pivot's tag. A group of near-duplicates is
    therefore compared roughly once instead of once per band.
    """
    entries = shared_buckets.select("tag", explode("buckets").alias("bucket"))
    pivots = (
        lookup_join(entries, entries.groupBy("bucket").count(), ["bucket"], "inner")
        .groupBy("tag")
        .agg(F.sum("count").alias("company"), collect_list("bucket").alias("buckets"))
        .select("tag", "company", explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(F.max(struct("company", "tag"))["tag"].alias("cell"))
    )
    assignments = lookup_join(entries, pivots, ["bucket"], "inner")
    return assignments.groupBy("tag").agg(collect_set("cell").alias("cells"))
