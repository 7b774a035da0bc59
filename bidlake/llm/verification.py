"""Verify similarity exactly within candidate groups (cells), avoiding all-pairs work in large cells.

A task compares the full shingle sets of the texts in a *tile* and emits a spanning forest of the
matches instead of all matching pairs. Most cells fit in one tile. For a larger cell:

1. It is split into blocks, with the pivot replicated to each. This resolves a group of
   near-duplicates of any size in linear time.
2. Its unmatched texts (the `stray` column), which are not yet in the pivot's component, may still
   match others. If they fill only a few blocks, each is compared with every block of the cell.
3. If there are many, as with pages that only share a template, the texts are regrouped into new
   cells by their rarest shingles, which loses no links, and steps 1 and 2 are applied to those.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    when,
    xxhash64,
)

from bidlake.llm.arrays import chunks
from bidlake.llm.frames import settled, shuffle_partitions
from bidlake.llm.signing import SimilarityConfig
from bidlake.llm.union_find import find_roots, union_find, unite
from bidlake.operators.joins import lookup_join
from bidlake.sources.scratch import materialize

FEW_STRAY_BLOCKS = 8

_SHINGLE_BATCH_SIZE = 4096
_LINK_BATCH_SIZE = 10_000


def intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose."""
    sizes = [len(shingles) for shingles in shingle_sets]
    hashes = np.concatenate(shingle_sets)
    order = np.argsort(hashes)
    is_duplicate = np.diff(hashes[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[
        order[equals_prev | equals_next]
    ]
    columns = np.cumsum(~equals_prev[equals_prev | equals_next]) - 1

    overlap = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for start in range(0, columns[-1] + 1 if len(columns) else 0, _SHINGLE_BATCH_SIZE):
        batch_slice = slice(
            *np.searchsorted(columns, [start, start + _SHINGLE_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(shingle_sets), columns[batch_slice][-1] - start + 1), np.float32
        )
        incidence[rows[batch_slice], columns[batch_slice] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlap, sizes)
    return overlap


def _cluster_representatives(shingle_sets: list[np.ndarray], percent: int) -> list[int]:
    """Return the lowest index in each set's cluster. Pairs, the common case, use a fast path."""
    if len(shingle_sets) == 2:
        overlap = len(np.intersect1d(*shingle_sets, assume_unique=True))
        return [
            0,
            int(
                100 * overlap
                < percent * (len(shingle_sets[0]) + len(shingle_sets[1]) - overlap)
            ),
        ]
    overlap = intersection_sizes(shingle_sets)
    union = overlap.diagonal()[:, None] + overlap.diagonal() - overlap
    return find_roots(
        len(shingle_sets), *np.nonzero(100 * overlap >= percent * union)
    ).tolist()


def _verified_links(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return links between digests that connect all similar texts within each `tile`."""

    def iter_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, bytes, np.ndarray]]:
        for batch in batches:
            shingle_sets = (
                shingles
                for chunk in config.sets(batch["text"])
                for shingles in chunk.each()
            )
            yield from zip(
                batch["tile"].to_pylist(), batch["digest"].to_pylist(), shingle_sets
            )

    def iter_links(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, bytes]]:
        for _, tile in groupby(iter_members(batches), itemgetter(0)):
            _, digests, shingle_sets = zip(*tile)
            for node, root in enumerate(
                _cluster_representatives(shingle_sets, config.percent)
            ):
                if node != root:
                    yield {"node": digests[node], "parent": digests[root]}

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return unite(
            map(
                pa.RecordBatch.from_pylist,
                chunks(iter_links(batches), _LINK_BATCH_SIZE),
            )
        )

    partitioned_df = (
        tiles.select("tile", "digest", "text")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return partitioned_df.mapInArrow(verify_partition, "node binary, parent binary")


def _block_count(config: SimilarityConfig, condition: Column) -> Column:
    """Build an aggregate counting the blocks needed for a cell's members that match `condition`."""
    block_fraction = octet_length("text") / config.block_bytes
    block_fraction = greatest(
        least(block_fraction, lit(1 / 4)), lit(1 / config.block_texts)
    )
    return ceil(
        F.sum(when(condition, ceil(block_fraction * 2**20)).otherwise(0)) / 2**20
    )


def _pivot_tiles(members: DataFrame, crowded: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the pivot to every block of its cell."""
    blocks_expr = (
        "IF(tag = cell, sequence(0, blocks - 1), array(pmod(xxhash64(digest), blocks)))"
    )
    assigned_df = lookup_join(members, crowded, ["cell"]).withColumn(
        "block", explode_outer(expr(blocks_expr))
    )
    return assigned_df.withColumn("tile", xxhash64("cell", "block"))


def _with_unmatched_members(
    members: DataFrame, forest: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return all members of cells that have unmatched texts, flagging those texts as `stray`.

    `strays` and `others` are the cell's block counts for unmatched and matched texts.
    """
    with_roots = lookup_join(members, forest.toDF("digest", "root"), ["digest"])
    with_roots = with_roots.withColumn("root", coalesce("root", "digest"))
    pivot_roots = (
        with_roots.filter("tag = cell")
        .groupBy("cell")
        .agg(F.min("root").alias("centre"))
    )
    flagged_df = settled(
        lookup_join(with_roots, pivot_roots, ["cell"], "inner"), "crowded-members"
    )
    flagged_df = flagged_df.withColumn("stray", expr("root <> centre"))
    block_counts = flagged_df.groupBy("cell").agg(
        _block_count(config, col("stray")).alias("strays"),
        _block_count(config, ~col("stray")).alias("others"),
    )
    return lookup_join(
        flagged_df,
        materialize(block_counts.filter("strays > 0"), "layout"),
        ["cell"],
        "inner",
    )


def _unmatched_tiles(flagged_df: DataFrame) -> DataFrame:
    """Build tiles that pair each block of unmatched texts with every block of the same cell."""
    block_expr = "IF(stray, pmod(xxhash64(digest), strays), strays + pmod(xxhash64(digest), others))"
    return (
        flagged_df.withColumn("block", expr(block_expr))
        .withColumn(
            "met", expr("explode(sequence(0, strays + IF(stray, others, 0) - 1))")
        )
        .withColumn(
            "tile", expr("xxhash64(cell, least(block, met), greatest(block, met))")
        )
    )


def _prefix_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each text's prefix: the shingles that could be its rarest match with a similar text.

    `rest` counts the shingles from that one onward, rarest first, and is an upper bound on overlap.
    """

    @arrow_udf("array<long>")
    def hash_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for shingle_sets in (
            chunk for batch in batches for chunk in config.sets(batch)
        ):
            yield pa.ListArray.from_arrays(
                shingle_sets.offsets, shingle_sets.hashes.view(np.int64)
            )

    shingles = texts.select(
        "digest", "root", hash_shingles.asNondeterministic()("text").alias("set")
    )
    shingles = shingles.selectExpr(
        "digest", "root", "size(set) AS size", "explode(set) AS shingle"
    )
    shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
    return (
        lookup_join(shingles, shared_shingles, ["shingle"], "inner")
        .groupBy("digest", "root", "size")
        .agg(
            expr(
                "sort_array(collect_list(struct(count, shingle)), false).shingle AS ranked"
            )
        )
        .selectExpr(
            "digest", "root", "size", "posexplode(ranked) AS (commoner, shingle)"
        )
        .selectExpr(
            "digest", "root", "bigint(size)", "shingle", "commoner + 1L AS rest"
        )
        .filter(f"100 * rest >= {config.percent} * size")
    )


def prefix_filter_cells(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Regroup texts so that any two similar texts with different `root` values share a cell.

    This is the positional prefix filter from Xiao, Wang, Lin and Yu, "Efficient Similarity Joins
    for Near Duplicate Detection" (2008), applied to whole groups instead of pairs. For each
    shingle, the pivot is the smallest text that could have a match. Texts that cannot reach the
    similarity threshold even with a text that small are pruned.
    """

    def build_overlap_filter(size_col: str) -> str:
        return (
            f"(100 + {config.percent}) * rest >= {config.percent} * (size + {size_col})"
        )

    # Each text explodes into hundreds of rows, so input size must not determine the partition count.
    partitioned_df = texts.repartition(shuffle_partitions(texts.sparkSession), "digest")
    texts = partitioned_df.select("tag", "digest", "text", "root").distinct()
    prefixes = settled(_prefix_shingles(texts, config), "rare-shingles")
    pivots = prefixes.filter(build_overlap_filter("size")).groupBy("shingle")
    pivots = pivots.agg(expr("min(struct(size, digest)) AS pivot"))
    candidates = lookup_join(prefixes, pivots, ["shingle"], "inner").filter(
        build_overlap_filter("pivot.size")
    )
    multi_root_flags = candidates.groupBy("shingle").agg(
        expr("min(root) <> max(root) AS several")
    )
    unresolved_df = lookup_join(
        candidates, multi_root_flags.filter("several"), ["shingle"], "left_semi"
    )
    assignments = unresolved_df.selectExpr("digest", "pivot.digest AS pivot").distinct()
    assignments = lookup_join(
        assignments,
        texts.selectExpr("digest AS pivot", "tag AS cell"),
        ["pivot"],
        "inner",
    )
    members = lookup_join(assignments, texts, ["digest"], "inner").select(
        "tag", "digest", "text", "cell"
    )
    return settled(members, "members")


def link_cells(
    members: DataFrame,
    config: SimilarityConfig,
    existing_forest: DataFrame | None = None,
) -> DataFrame:
    """Build the `union_find` forest over the digests of `members` (`tag`, `digest`, `text`, `cell`).

    `existing_forest` holds the links found so far, and is passed only for already regrouped cells.
    """
    block_counts = members.groupBy("cell").agg(
        _block_count(config, lit(True)).alias("blocks")
    )
    large_cells = materialize(block_counts.filter("blocks > 1"), "crowded")
    links = _verified_links(_pivot_tiles(members, large_cells), config)
    forest = union_find(
        links if existing_forest is None else existing_forest.union(links)
    )
    if large_cells.isEmpty():
        return forest

    flagged_df = _with_unmatched_members(
        lookup_join(members, large_cells, ["cell"], "inner"), forest, config
    )
    needs_regrouping = col("strays") > FEW_STRAY_BLOCKS
    if existing_forest is None and not flagged_df.filter(needs_regrouping).isEmpty():
        regrouped_df = prefix_filter_cells(flagged_df.filter(needs_regrouping), config)
        forest = link_cells(regrouped_df, config, forest)
        flagged_df = flagged_df.filter(~needs_regrouping)
    return union_find(
        forest.union(_verified_links(_unmatched_tiles(flagged_df), config))
    )
