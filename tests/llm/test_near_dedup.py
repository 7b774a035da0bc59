"""Tests for SuperMinHash signatures, union-find, and near-deduplication of documents and lines."""

from __future__ import annotations

import itertools
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from bidlake.llm import banding, superminhash, verification
from bidlake.llm.arrays import (
    GOLDEN_GAMMA,
    from_byte_buffers,
    lengths_to_offsets,
    splitmix64,
)
from bidlake.llm.line_dedup import LINE_SIMILARITY, dedup_lines, drop_repeated_lines
from bidlake.llm.near_dedup import (
    STRICT_DOCUMENT_SIMILARITY,
    drop_near_duplicates,
    find_near_duplicates,
)
from bidlake.llm.shingles import ShingleSets
from bidlake.llm.signing import text_digest, text_tag
from bidlake.llm.superminhash import signatures
from bidlake.llm.union_find import union_find
from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.corpus import (
    replace_words,
    make_documents_df,
    sorted_tuples,
    generate_text,
)


def make_sets(*sets: range) -> ShingleSets:
    values = np.fromiter(itertools.chain(*sets), np.uint64)
    return ShingleSets(
        splitmix64(values), lengths_to_offsets(np.array(list(map(len, sets))))
    )


def brute_force_signature(hashes: np.ndarray, num_slots: int) -> list[int]:
    signature = [2**32 - 1] * num_slots
    for state in (hashes * GOLDEN_GAMMA >> 32).tolist():
        perm = list(range(num_slots))
        for rank in range(num_slots):
            state = (state ^ state >> 15) * superminhash._MULTIPLIER % 2**32
            swap_index = rank + ((state >> 8) * (num_slots - rank) >> 24)
            perm[rank], perm[swap_index] = perm[swap_index], perm[rank]
            signature[perm[rank]] = min(
                signature[perm[rank]], rank << 24 | state % 2**24
            )
    return signature


def test_early_termination_does_not_change_signatures():
    sets = make_sets(range(1), range(0), range(5), range(40), range(600))
    assert signatures(sets, 48).tolist() == [
        brute_force_signature(s, 48) for s in sets.each()
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    pairs = ((range(n, n + 30), range(n + 10, n + 40)) for n in range(0, 40_000, 40))
    signature_matrix = signatures(make_sets(*itertools.chain(*pairs)), 100)
    estimates = (signature_matrix[::2] == signature_matrix[1::2]).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.65 * (0.5 * 0.5 / 100)


def test_hot_bucket_is_distributed_across_shards():
    tags = splitmix64(np.arange(4000, dtype=np.uint64)).view(np.int64)
    batch = pa.record_batch(
        {"tag": tags, "buckets": from_byte_buffers(tags * 0, 8 * np.arange(4001))}
    )
    shards = pa.Table.from_batches(banding._shard_entries(batch, 10))
    assert max(len(packed_tags) for packed_tags in shards["tags"].to_pylist()) < 8 * 500


def test_union_find_merges_chain_and_star_graphs_across_tasks(spark):
    chain = random.Random(1).sample(range(1000, 1200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((50, n) for n in range(100)),
        (7000, 7001),
        (7001, 7000),
    ]
    forest_df = union_find(
        make_df(spark, edges, "a bigint, b bigint"), links_per_task=80
    )
    expected = (
        {n: 1000 for n in range(1001, 1200)}
        | {n: 0 for n in range(1, 100)}
        | {7001: 7000}
    )
    assert sorted(forest_df.collect()) == sorted(expected.items())


@pytest.mark.parametrize("few_stray_blocks", [0, 99], ids=["dealt anew", "tiled"])
def test_components_match_brute_force_when_cells_are_split_into_blocks(
    spark, monkeypatch, few_stray_blocks
):
    monkeypatch.setattr(verification, "FEW_STRAY_BLOCKS", few_stray_blocks)
    original = generate_text("original", 150)
    chain = [generate_text("chain", 120)]
    while len(chain) < 15:
        chain.append(replace_words(chain[-1], 1, len(chain)))
    variants = [replace_words(original, 1 + n % 4, n) for n in range(60)]
    edited_variants = [replace_words(text, 1, "twin") for text in variants[3::4]]
    words = [f"w{n}" for n in range(24)]
    threshold_texts = [" ".join(words), " ".join(words[:21]), " ".join(words[4:])]
    long_text = generate_text("long", 40_000)
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "One two",
        "ONE\t\ttwo ",
        "two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts = [
        *variants,
        *edited_variants,
        *chain,
        *[original] * 30,
        *threshold_texts,
        long_text,
        f"{long_text} on",
        *edge_cases,
    ]
    random.Random(2).shuffle(texts)

    sets = list(map(brute_force.word_set, texts))
    roots = brute_force.cluster_representatives(sets, 85)
    expected = [(n, len(sets[n]), root, n == root) for n, root in enumerate(roots)]
    small_block_config = replace(STRICT_DOCUMENT_SIMILARITY, block_texts=8)
    result_df = find_near_duplicates(
        make_documents_df(spark, enumerate(texts)), small_block_config
    )
    assert sorted(result_df.collect()) == expected
    full_text_root, at_threshold_root, below_threshold_root = (
        roots[texts.index(text)] for text in threshold_texts
    )
    assert full_text_root == at_threshold_root != below_threshold_root


def test_prefix_filter_prunes_pages_that_share_only_a_template(spark):
    pages = [
        f"{generate_text('template', 100)} {generate_text(n, 12 + n % 30, 'abcdefgh')}"
        for n in range(2000)
    ]
    df = make_df(spark, zip([*pages, f"{pages[7]} more"]), "text string")
    df = df.select("text", text_tag(), text_digest(), text_digest().alias("root"))
    candidates = verification.prefix_filter_cells(
        df, STRICT_DOCUMENT_SIMILARITY
    ).collect()
    assert sorted(row.text for row in candidates) == [pages[7], f"{pages[7]} more"]


def test_default_jaccard_threshold_is_80_percent(spark):
    words = [f"w{n}" for n in range(104)]
    texts = map(" ".join, [words, words[:84], words[21:]])
    deduped_df = drop_near_duplicates(make_documents_df(spark, enumerate(texts)))
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2]


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 80) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (None, text_a),
        (9, text_b),
        (None, text_c),
    ]
    df = make_documents_df(spark, rows + [(7, None)] * 2)
    assert sorted_tuples(
        find_near_duplicates(df).drop("n_shingles").collect()
    ) == sorted_tuples(
        [*[(5, 5, True)] * 3, (None, 5, False), (9, 5, False), (None, None, True)]
        + [(7, 7, True)] * 2
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    expected = [(5, text_a), (5, text_b), (None, text_c), (7, None)]
    assert sorted_tuples(deduped_df.collect()) == sorted_tuples(
        make_documents_df(spark, expected).collect()
    )


def test_keeps_first_line_of_each_cluster(spark):
    rng = random.Random(3)
    base_lines = [generate_text(n, 25) for n in range(6)]
    variants = [replace_words(line, n % 4, n) for line in base_lines for n in range(8)]
    edge_cases = [
        "",
        "  ",
        "\r",
        "Hi",
        " hI\r",
        "Ho",
        generate_text("long", 20_000),
        *base_lines,
    ]
    line_pool = (
        variants + edge_cases + [generate_text(f"own {n}", 12) for n in range(30)]
    )
    docs = [rng.choices(line_pool, k=rng.randint(1, 7)) for _ in range(40)] + [
        edge_cases
    ]

    positions = [
        (doc_id, i) for doc_id, lines in enumerate(docs) for i in range(len(lines))
    ]
    sets = [
        brute_force.shingle_set(docs[doc_id][i].strip().lower(), 7)
        for doc_id, i in positions
    ]
    retained = {
        positions[root] for root in brute_force.cluster_representatives(sets, 80)
    }
    expected = [
        (
            doc_id,
            "\n".join(line for i, line in enumerate(lines) if (doc_id, i) in retained),
            [i for i in range(len(lines)) if (doc_id, i) not in retained],
        )
        for doc_id, lines in enumerate(docs)
    ]
    df = make_documents_df(spark, enumerate(map("\n".join, docs)))
    result_df = dedup_lines(df, replace(LINE_SIMILARITY, block_texts=4))
    assert (
        sorted(result_df.select("doc_id", "text", "removed_lines").collect())
        == expected
    )


def test_drops_document_only_when_all_lines_are_removed(spark):
    unique_text = generate_text("own", 9)
    shared_line = generate_text("shared", 9)
    unchanged = [(1, shared_line), (1, shared_line), (3, None), (4, ""), (5, "\n \n")]
    unique_text += "\n" * 200_000
    df = make_documents_df(
        spark,
        [
            *unchanged,
            (2, f"{shared_line}\n\n{shared_line}"),
            (None, f"{shared_line}\n{unique_text}"),
        ],
    )
    deduped_df = drop_repeated_lines(df)
    assert deduped_df.dtypes == df.dtypes
    expected_df = make_documents_df(spark, [*unchanged, (None, unique_text)])
    assert sorted_tuples(deduped_df.collect()) == sorted_tuples(expected_df.collect())
