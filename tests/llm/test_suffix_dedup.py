"""Tests for suffix run merging and repeated passage removal against a brute-force reference."""

from __future__ import annotations

import os
from collections import Counter
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from bidlake.llm import suffix_dedup, suffix_runs
from bidlake.llm.suffix_dedup import remove_repeated_passages
from bidlake.llm.suffix_runs import merge_runs, pack_run, unpack_run
from tests.llm import brute_force
from tests.llm.corpus import (
    replace_words,
    make_documents_df,
    sorted_tuples,
    generate_text,
)


def merge_suffix_runs(runs: list[list[bytes]]) -> list[tuple[int, bytes]]:
    packed = [
        pack_run([(text, b"", None, 0, 0) for text in sorted(run)]) for run in runs
    ]
    return [
        (lcp, suffix[0]) for lcp, suffix in merge_runs(list(map(unpack_run, packed)))
    ]


@given(
    st.lists(
        st.lists(st.text("a\0b", max_size=6).map(str.encode), min_size=1), max_size=9
    )
)
def test_merge_runs_returns_sorted_suffixes_with_lcp_lengths(runs):
    texts = sorted(sum(runs, []))
    lcp_lengths = (
        len(os.path.commonprefix(pair)) for pair in zip([b"", *texts], texts)
    )
    assert merge_suffix_runs(runs) == list(zip(lcp_lengths, texts))


def test_merge_runs_compares_common_prefix_once_per_run(monkeypatch):
    runs = [
        [b"p" * 50 + f"{n * 8 + run:04}".encode() for n in range(40)]
        for run in range(8)
    ]
    packed = [pack_run([(text, b"", 1, 0, 0) for text in run]) for run in runs]
    original_common_prefix = suffix_runs.common_prefix
    known_lengths = []

    def common_prefix_spy(first: bytes, second: bytes, known_length: int) -> int:
        known_lengths.append(known_length)
        return original_common_prefix(first, second, known_length)

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    assert len(list(merge_runs(list(map(unpack_run, packed))))) == 320
    assert sum(known_length < 50 for known_length in known_lengths) == len(runs) - 1


@given(
    st.lists(st.text("ab", min_size=12, max_size=150), min_size=1, max_size=5),
    st.booleans(),
)
def test_anchored_suffixes_find_every_repeated_window(texts, has_hot_keys):
    texts = [text.encode() for text in texts]
    layout = suffix_dedup._RangeLayout(
        12, frozenset(text[2:10] for text in texts if has_hot_keys)
    )
    zeros = [0] * len(texts)
    segments = {
        "doc_id": range(len(texts)),
        "text_hash": zeros,
        "bytes": texts,
        "offset": zeros,
    }
    suffixes = sorted(suffix_dedup._iter_suffixes([pa.record_batch(segments)], layout))
    spans = suffix_dedup._iter_repeated_spans(
        unpack_run(pack_run(suffixes)), layout.length, layout.core
    )
    assert {
        (doc_id, pos) for doc_id, _, start, end in spans for pos in range(start, end)
    } == {
        (doc_id, pos)
        for doc_id, expected_spans in enumerate(brute_force.repeated_spans(texts, 12))
        for span in expected_spans
        for pos in range(*span)
    }


def assert_matches_brute_force(spark, rows: list[tuple], length: int) -> None:
    texts = [(text or "").encode() for _, text in rows]
    expected = [
        (doc_id, spans, brute_force.remove_spans(text, spans))
        for (doc_id, _), text, spans in zip(
            rows, texts, brute_force.repeated_spans(texts, length)
        )
    ]
    actual = remove_repeated_passages(make_documents_df(spark, rows), length).collect()
    actual = [
        (r.doc_id, list(map(tuple, r.removed_spans)), bytes(r.kept_bytes))
        for r in actual
    ]
    assert sorted_tuples(actual) == sorted_tuples(expected)


@pytest.mark.parametrize("direct_ranges", [99, 0], ids=["direct", "relayed"])
def test_removes_exactly_the_bytes_in_repeated_windows(
    spark, monkeypatch, configure, direct_ranges
):
    configure({"spark.sql.shuffle.partitions": "10"})
    monkeypatch.setattr(suffix_dedup, "DIRECT_RANGES", direct_ranges)
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_RUN", 200)
    monkeypatch.setattr(suffix_dedup, "RUNS_AT_ONCE", 5)
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 30_000)
    exact, short, halves = (
        generate_text(seed, 90, "abcdefgh") for seed in ("exact", "short", "halves")
    )
    texts = [
        *(
            f"{generate_text(n, n)} {passage} {generate_text(-n, 40)}"
            for n in range(12)
        ),
        *(f"{delimiter}{exact[:200]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{short[:199]}{delimiter}" for delimiter in "12"),
        *(f"{passage[:-9]}{accent}" for accent in "èê"),
        *(halves[:150], halves[150:300], halves[:300]),
        *(
            long_text,
            replace_words(long_text, 300, 1),
            "a" * 200,
            "b" * 201,
            "c\0" * 40_000,
            None,
            "",
        ),
    ]
    duplicate_id_rows = [(None, generate_text("twice", 50))] * 2 + [
        (0, generate_text("same id", 50))
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *duplicate_id_rows], 200)


def test_skewed_boilerplate_is_split_across_ranges_without_losing_matches(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    line = generate_text("boilerplate", 30)[:150]
    rows = [
        (n, f"{generate_text(n % 500, 4)} {line} {generate_text(n % 900, 8)}")
        for n in range(1500)
    ]
    documents_df = make_documents_df(spark, rows)
    layout = suffix_dedup._plan_layout(documents_df, 200)
    segments = (
        suffix_dedup._split_segments(documents_df, 200, 1000).toArrow().to_batches()
    )
    packets = suffix_dedup._build_packets(
        sorted(suffix_dedup._iter_suffixes(segments, layout)), layout
    )
    sizes = Counter(
        {range_id: len(list(unpack_run(run))) for range_id, run, _ in packets if run}
    )
    assert layout.crowded and max(sizes.values()) < sizes.total() / 10
    assert_matches_brute_force(spark, rows, 200)


def test_two_stage_shuffle_reduces_packet_count_with_one_suffix_per_task_and_range():
    suffixes = [(generate_text(n, 9).encode(), b"", n, n, 0) for n in range(40_000)]
    layout = suffix_dedup._RangeLayout(
        200, splitters=tuple(s[0] for s in sorted(suffixes)[100::100])
    )
    tasks = [sorted(suffixes[task::100]) for task in range(100)]
    first_stage = sorted(
        packet
        for task in tasks
        for packet in suffix_dedup._build_packets(task, layout, 20)
    )
    second_stage = [
        packet
        for _, relay_packets in groupby(first_stage, itemgetter(0))
        for batch in suffix_dedup._merge_and_split_runs(
            [
                suffix_dedup._to_record_batch(
                    list(relay_packets), suffix_dedup._PACKET_TYPE
                )
            ],
            layout,
        )
        for packet in batch.to_pylist()
    ]
    direct = [
        packet for task in tasks for packet in suffix_dedup._build_packets(task, layout)
    ]
    assert len(first_stage) + len(second_stage) < len(direct) / 2
    assert sorted(
        (p["range"], s) for p in second_stage for _, s in unpack_run(p["run"])
    ) == sorted(
        (range_id, suffix)
        for range_id, run, _ in direct
        for _, suffix in unpack_run(run)
    )


def test_rejects_passage_length_shorter_than_anchor(spark):
    with pytest.raises(ValueError, match="8 bytes"):
        remove_repeated_passages(make_documents_df(spark, []), 7)
