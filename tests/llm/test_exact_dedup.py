"""Tests for exact deduplication, including duplicate groups that span range partitions."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from bidlake.llm import exact_dedup
from bidlake.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import make_documents_df, sorted_tuples, generate_text

LONG_TEXT = generate_text("long", 50_000)
TEXTS = [
    *["the same in a third of all rows"] * 60,
    *(generate_text(n % 70, 5) for n in range(100)),
    *("a b", "a \t\x0b\r\n b", "a b ", " a b", "A b", "a\xa0b", "a\x1cb", "a\0", "a"),
    *(None, "", " ", "\n\n", f"{LONG_TEXT}x", f"{LONG_TEXT}y", f"{LONG_TEXT}x"),
]
ROWS = [
    *enumerate(TEXTS, -20),
    (-20, TEXTS[0]),
    (None, "a b"),
    (None, "alone"),
    (None, "alone"),
]


@pytest.mark.parametrize("ranges", [1, 5, 40])
def test_keeps_one_row_with_smallest_id_per_group(spark, ranges):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = []
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        ]
    result_df = find_exact_duplicates(make_documents_df(spark, ROWS), ranges)
    assert sorted_tuples(result_df.collect()) == sorted_tuples(expected)


def test_hot_key_is_distributed_across_all_ranges(spark):
    skewed_df = make_documents_df(spark, [(1, "again")] * 3000).repartition(50)
    ranged_df = exact_dedup._assign_ranges(
        exact_dedup._with_range_key(skewed_df),
        exact_dedup._sample_splitters(skewed_df, 10),
    )
    sizes = [row["count"] for row in ranged_df.groupBy("range").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 600
