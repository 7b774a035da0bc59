"""Remove all repeated passages, detected with a distributed merge sort of suffixes.

Sorting every suffix would shuffle a full passage length for each byte of the corpus. Instead, each
passage-length window selects a content-defined anchor (a minimizer): the position of its smallest
8-byte hash. Identical windows select the same anchor, and adjacent windows usually share one. Only
suffixes at anchors are sorted, about one per 80 bytes, each with the context that its windows cover
on both sides. The result is still exact, and hashes never determine a match.

1. Tasks sort their suffixes, range-partition them at sampled splitters, and emit front-coded runs.
2. Each range's runs are merged with a loser tree, which yields that part of the suffix array along
   with the longest common prefix (LCP) lengths of adjacent suffixes.
3. Two suffixes are in a repeated passage if their match lengths before and after the anchors sum
   to at least the passage length.

Suffixes with the same core prefix must go to the same range. If the sample shows that a prefix is
skewed, its windows are sorted individually instead, so they can be partitioned at any point.

With very many ranges, a task would have only one or two suffixes per range, too few to front-code.
Runs are then shuffled in two stages: first to intermediate tasks, which each handle a group of
adjacent ranges, merge their input and partition it again (Kurpicz, Mehnert, Sanders and Schimek,
"Scalable Distributed String Sorting", 2024).
"""

from __future__ import annotations

from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from math import isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    zip_with,
)

from bidlake.functions.binding import let
from bidlake.llm.arrays import (
    GOLDEN_GAMMA,
    chunks,
    sliding_argmin,
    uint64_windows,
    ranges,
    rebatch,
    run_starts,
    to_byte_buffers,
)
from bidlake.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    settled,
    shuffle_partitions,
    text_or_empty,
    unpack_documents,
    join_on_document_key,
)
from bidlake.llm.suffix_runs import (
    Entry,
    Suffix,
    common_prefix,
    merge_runs,
    pack_run,
    unpack_run,
)
from bidlake.sources.scratch import materialize

PASSAGE_BYTES = 200
# Target input text size per range. Capping the range count also caps the number of splitters.
RANGE_BYTES = 8 << 20
MAX_RANGES = 1 << 20
# Above this many ranges, a task merges several ranges sequentially.
MAX_TASKS = 1 << 16
# Above this many ranges, shuffling long runs twice is cheaper than shuffling short runs once.
DIRECT_RANGES = 1 << 12
SAMPLES_PER_RANGE = 128
SUFFIXES_PER_RUN = 100_000
RUNS_AT_ONCE = 1024

_HASHED_BYTES = 8
_SEGMENT_BYTES = 1 << 16
_SAMPLED_SEGMENT_BYTES = 256

# A document key, followed by the start and end offsets of repeated bytes in that document.
Span = tuple[int | None, int, int, int]
_SPAN_SCHEMA = "doc_id long, text_hash long, start long, end long"
_SPAN_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "text_hash", "start", "end"), pa.int64())
)
_PACKET_TYPE = pa.struct(
    {"range": pa.int32(), "run": pa.binary(), "spans": pa.list_(_SPAN_TYPE)}
)


@dataclass(frozen=True)
class _RangeLayout:
    """Suffix selection parameters and range boundaries for passages of the given `length`."""

    length: int
    crowded: frozenset[bytes] = frozenset()
    splitters: tuple[bytes, ...] = ()

    @property
    def core(self) -> int:
        """Number of bytes, starting at the anchor, guaranteed to be inside the window."""
        return max(self.length // 5, _HASHED_BYTES)

    @property
    def reach(self) -> int:
        """Number of candidate anchor positions in a window."""
        return self.length - self.core + 1

    @property
    def ranges(self) -> int:
        return len(self.splitters) + 1


def _to_record_batch(rows: list[tuple], kind: pa.StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, kind))


def _split_segments(
    documents: DataFrame, length: int, step: int, share: float = 1.0
) -> DataFrame:
    """Split texts into overlapping segments so that each window is contained in exactly one."""
    num_bytes = octet_length("bytes")
    offsets_df = (
        documents.select(*document_key(), text_or_empty().cast("binary").alias("bytes"))
        .filter(num_bytes >= length)
        .withColumn("offset", explode(sequence(lit(0), num_bytes - length, lit(step))))
    )
    segment = substring("bytes", col("offset") + 1, lit(step + length - 1))
    return (offsets_df.sample(share, seed=0) if share < 1 else offsets_df).withColumn(
        "bytes", segment
    )


def _iter_suffixes(
    segments: Iterable[pa.RecordBatch], layout: _RangeLayout
) -> Iterator[Suffix]:
    length = layout.length
    core_length = layout.core
    skewed_prefixes = layout.crowded
    for batch in rebatch(segments, 2 * _SEGMENT_BYTES):
        data, offsets = to_byte_buffers(batch["bytes"])
        windows = ranges(offsets[:-1], np.diff(offsets) - length + 1)
        anchors = sliding_argmin(
            uint64_windows(data) * GOLDEN_GAMMA >> np.uint64(32), layout.reach
        )[windows]
        is_start = run_starts(anchors)
        first_windows = windows[is_start]
        anchors = anchors[is_start]
        last_windows = windows[np.roll(is_start, -1)]
        rows = np.searchsorted(offsets, anchors, side="right") - 1
        shifts = (batch["offset"].to_numpy() - offsets[:-1]).tolist()
        row_metadata = list(
            zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist(), shifts)
        )
        text = data.tobytes()
        for first, anchor, last, row in np.column_stack(
            [first_windows, anchors, last_windows, rows]
        ).tolist():
            doc_id, text_hash, shift = row_metadata[row]
            if (
                skewed_prefixes
                and text[anchor : anchor + core_length] in skewed_prefixes
            ):
                for start in range(first, last + 1):
                    yield text[
                        start : start + length
                    ], b"", doc_id, text_hash, start + shift
            else:
                yield text[anchor : last + length], text[
                    first:anchor
                ], doc_id, text_hash, anchor + shift


def _select_splitters(sample: DataFrame, layout: _RangeLayout) -> list[bytes]:
    """Return one in every `SAMPLES_PER_RANGE` distinct sampled suffixes, in sorted order."""

    def extract_suffixes(
        segments: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        suffix_type = pa.struct({"suffix": pa.binary(), "before": pa.binary()})
        for chunk in chunks(_iter_suffixes(segments, layout), SUFFIXES_PER_RUN):
            yield _to_record_batch(
                sorted({suffix[:2] for suffix in chunk}), suffix_type
            )

    suffixes_df = (
        sample.mapInArrow(extract_suffixes, "suffix binary, before binary")
        .distinct()
        .select("suffix")
    )
    suffixes_df = materialize(suffixes_df, "suffixes")
    step = max(SAMPLES_PER_RANGE, suffixes_df.count() // MAX_RANGES + 1)
    num_partitions = suffixes_df.count() // (10 * SUFFIXES_PER_RUN) + 1
    sorted_df = suffixes_df.repartitionByRange(
        num_partitions, "suffix"
    ).sortWithinPartitions("suffix")
    position = monotonically_increasing_id() + F.hash(spark_partition_id())
    return [
        bytes(row.suffix)
        for row in sorted_df.filter(pmod(position, step) == 0).collect()
    ]


def _plan_layout(documents: DataFrame, length: int) -> _RangeLayout:
    """Choose splitters from a sample. They affect partition balance but never the result."""
    layout = _RangeLayout(length)
    total_bytes = documents.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 1
    target_ranges = min(
        max(shuffle_partitions(documents.sparkSession), total_bytes // RANGE_BYTES),
        MAX_RANGES,
    )
    fraction = target_ranges * SAMPLES_PER_RANGE * (layout.reach + 1) / 2 / total_bytes
    sample = materialize(
        _split_segments(documents, length, _SAMPLED_SEGMENT_BYTES, fraction), "sample"
    )

    def find_skewed_prefixes(candidates: list[bytes]) -> frozenset[bytes]:
        counts = Counter(suffix[: layout.core] for suffix in candidates)
        return frozenset(prefix for prefix, count in counts.items() if count > 2)

    candidates = _select_splitters(sample, layout)
    if skewed_prefixes := find_skewed_prefixes(candidates):
        candidates = _select_splitters(sample, replace(layout, crowded=skewed_prefixes))
        skewed_prefixes |= find_skewed_prefixes(candidates)
    splitters = {
        suffix if suffix[: layout.core] in skewed_prefixes else suffix[: layout.core]
        for suffix in candidates
    }
    return _RangeLayout(length, skewed_prefixes, tuple(sorted(splitters)))


def _joined(spans: list[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans within each document."""
    merged: list[Span] = []
    for span in sorted(spans, key=lambda span: (span[1], span[0] or 0, span[2])):
        if merged and merged[-1][:2] == span[:2] and merged[-1][3] >= span[2]:
            merged[-1] = *merged[-1][:3], max(merged[-1][3], span[3])
        else:
            merged.append(span)
    return merged


def _deduplicate_suffixes(
    suffixes: Iterable[Suffix],
) -> tuple[list[Suffix], list[Span]]:
    """Deduplicate sorted suffixes that are identical on both sides of their anchors.

    Duplicates are already known to be repeated passages, so their spans are also returned.
    """
    distinct = []
    duplicate_spans = []
    context_key = itemgetter(1)
    for text, group in groupby(suffixes, itemgetter(0)):
        for left_context, (first, *duplicates) in groupby(
            sorted(group, key=context_key), context_key
        ):
            distinct.append(first)
            for _, _, doc_id, text_hash, anchor in (
                (first, *duplicates) if duplicates else ()
            ):
                duplicate_spans.append(
                    (doc_id, text_hash, anchor - len(left_context), anchor + len(text))
                )
    return distinct, _joined(duplicate_spans)


def _build_packets(
    suffixes: Iterable[Suffix], layout: _RangeLayout, stride: int = 1
) -> list[tuple]:
    """Split sorted suffixes into one run per `stride` ranges, keyed by one of those ranges.

    Spans of duplicates are distributed round-robin to avoid skew.
    """
    distinct, duplicate_spans = _deduplicate_suffixes(suffixes)
    salt = hash(distinct[0][3:])
    spans_by_range = defaultdict(list)
    for index, span in enumerate(duplicate_spans, salt):
        spans_by_range[index % layout.ranges].append(span)
    runs = groupby(
        distinct, lambda suffix: bisect(layout.splitters, suffix[0]) // stride
    )
    return [
        *(
            (range_group * stride + salt % stride, pack_run(list(run)), [])
            for range_group, run in runs
        ),
        *((range_id, None, spans) for range_id, spans in spans_by_range.items()),
    ]


def _merge_and_split_runs(
    packets: Iterable[pa.RecordBatch], layout: _RangeLayout
) -> Iterator[pa.RecordBatch]:
    """Merge runs in batches of about `RANGE_BYTES` and split each result into one run per range."""
    for batch in rebatch(packets, RANGE_BYTES):
        yield batch.filter(batch["run"].is_null()).cast(pa.schema(_PACKET_TYPE))
        if runs := [unpack_run(run) for run in batch["run"].drop_null().to_pylist()]:
            yield _to_record_batch(
                _build_packets((suffix for _, suffix in merge_runs(runs)), layout),
                _PACKET_TYPE,
            )


def _group_match_spans(group: list[Entry], length: int) -> Iterator[Span]:
    """Yield the repeated spans around a group of adjacent suffix array entries.

    Adjacent suffix clusters are merged in descending LCP order. Each cluster is sorted by reversed
    left context (the text before the anchor), so a suffix's best left match is an immediate
    neighbour. The smaller cluster is always merged into the larger one.
    """
    left_lengths = [0] * len(group)
    right_lengths = [0] * len(group)
    stack: list[tuple[int, list[tuple[bytes, int]]]] = []

    def merge_clusters(min_lcp: int) -> None:
        while len(stack) > 1 and stack[-1][0] >= min_lcp:
            (right_length, upper), (lower_lcp, lower) = stack.pop(), stack.pop()
            smaller, larger = (
                (upper, lower) if len(upper) < len(lower) else (lower, upper)
            )
            for member in smaller:
                position = bisect(larger, member)
                for neighbour in larger[max(position - 1, 0) : position + 1]:
                    if (
                        left_length := common_prefix(member[0], neighbour[0])
                    ) + right_length >= length:
                        for index in (member[1], neighbour[1]):
                            left_lengths[index] = max(left_lengths[index], left_length)
                            right_lengths[index] = max(
                                right_lengths[index], right_length
                            )
                larger.insert(position, member)
            stack.append((lower_lcp, larger))

    for index, (lcp, suffix) in enumerate(group):
        merge_clusters(lcp)
        stack.append((lcp, [(suffix[1][::-1], index)]))
    merge_clusters(0)
    for (_, (_, _, doc_id, text_hash, anchor)), left_length, right_length in zip(
        group, left_lengths, right_lengths
    ):
        if right_length:
            yield doc_id, text_hash, anchor - left_length, anchor + right_length


def _iter_repeated_spans(
    entries: Iterable[Entry], length: int, core_length: int
) -> Iterator[Span]:
    group: list[Entry] = []
    for entry in entries:
        if entry[0] < core_length:
            if len(group) > 1:
                yield from _group_match_spans(group, length)
            group = []
        group.append(entry)
    yield from _group_match_spans(group, length)


def _merge_range(
    packets: Iterable[tuple], length: int, core_length: int
) -> Iterator[Span]:
    """Merge the packets of one range and yield its repeated spans.

    A passage that is common across the corpus appears once in every run. When many runs accumulate,
    they are compacted into one deduplicated run, so memory scales with the range's distinct suffixes.
    """
    runs, max_runs = [], RUNS_AT_ONCE
    for _, run, known_spans in packets:
        yield from zip(*(field.to_pylist() for field in known_spans.values.flatten()))
        if run.is_valid:
            runs.append(unpack_run(run.as_py()))
        if len(runs) >= max_runs:
            distinct, duplicate_spans = _deduplicate_suffixes(
                suffix for _, suffix in merge_runs(runs)
            )
            yield from duplicate_spans
            runs, max_runs = [unpack_run(pack_run(distinct))], RUNS_AT_ONCE + len(
                distinct
            ) // 8
    yield from _iter_repeated_spans(merge_runs(runs), length, core_length)


def _find_covering_spans(documents: DataFrame, layout: _RangeLayout) -> DataFrame:
    """Return possibly overlapping spans that together cover exactly the repeated bytes."""
    length, core_length = layout.length, layout.core
    stride = isqrt(layout.ranges) if layout.ranges > DIRECT_RANGES else 1
    num_partitions = min(layout.ranges, MAX_TASKS)

    def build_sorted_runs(
        segments: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for suffixes in chunks(_iter_suffixes(segments, layout), SUFFIXES_PER_RUN):
            suffixes.sort(key=itemgetter(0))
            yield _to_record_batch(
                _build_packets(suffixes, layout, stride), _PACKET_TYPE
            )
            suffixes.clear()

    def iter_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Span]:
        packets = (packet for batch in batches for packet in zip(*batch.columns))
        for _, range_packets in groupby(packets, itemgetter(0)):
            yield from _merge_range(range_packets, length, core_length)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(chunk, _SPAN_TYPE)
            for chunk in chunks(iter_spans(batches), 10_000)
        )

    # Sort so that a retried task produces the same runs regardless of input row order.
    segments = _split_segments(documents, length, _SEGMENT_BYTES)
    segments = segments.sortWithinPartitions("text_hash", "offset", "doc_id")
    packets = segments.mapInArrow(
        build_sorted_runs, f"range int, run binary, spans array<struct<{_SPAN_SCHEMA}>>"
    )
    if stride > 1:
        intermediate_df = packets.repartitionById(
            num_partitions, "range"
        ).sortWithinPartitions(*packets.columns)
        packets = intermediate_df.mapInArrow(
            lambda batches: _merge_and_split_runs(batches, layout), packets.schema
        )
    partitioned_df = packets.repartitionById(
        num_partitions, "range"
    ).sortWithinPartitions("range")
    return partitioned_df.mapInArrow(merge_partition, _SPAN_SCHEMA)


def find_repeated_spans(documents: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Return the key and maximal repeated spans (`removed_spans`) of each document that has any."""
    if length < _HASHED_BYTES:
        raise ValueError(f"a passage has {_HASHED_BYTES} bytes at least")
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return settled(
        _find_covering_spans(documents, _plan_layout(documents, length))
        .distinct()
        .withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("span", count_if("opens").over(window))
        .groupBy(*DOCUMENT_KEY, "span")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "bounds"
            )
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list("bounds")).alias("removed_spans")),
        "spans",
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], octet_length(content).cast("long"))
    segments = zip_with(
        starts, ends, lambda start, end: substring(content, start + 1, end - start)
    )
    return array_join(segments.cast("array<string>"), "").cast("binary")


def remove_repeated_passages(
    documents: DataFrame, length: int = PASSAGE_BYTES
) -> DataFrame:
    """Add `removed_spans` (zero-based `start`, exclusive `end`) and `kept_bytes` to each row.

    Text is processed as UTF-8. A byte is removed if it is part of a `length`-byte sequence that
    also occurs elsewhere, in the same row or another. All occurrences are removed, including those
    in duplicate rows. Matches never cross rows. `kept_bytes` is binary because a span may end in
    the middle of a character. Null text is treated as empty, text shorter than a passage is
    unchanged, and empty input produces empty output.
    """
    spans = coalesce("removed_spans", array())
    kept_bytes = let(
        text_or_empty("row.text").cast("binary"),
        lambda content: _remove_spans(content, spans),
    )
    joined_df = join_on_document_key(documents, find_repeated_spans(documents, length))
    return unpack_documents(
        joined_df, {"removed_spans": spans, "kept_bytes": kept_bytes}
    )
