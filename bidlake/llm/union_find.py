"""Distributed union-find over an edge table that may be far too large for one machine.

The forest is a (`node`, `parent`) table in which the parent is the smaller node. Two steps alternate
until every node points directly to a single root. Union: links are partitioned by node, and each
task runs union-find locally. Find: a join replaces each parent with its own smallest parent (path
halving). Rows are never grouped by root, however many children it has. Each forest is checkpointed
to shared storage, so losing an executor only reruns its tasks from the current step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bidlake.llm.arrays import rebatch
from bidlake.operators.joins import lookup_join
from bidlake.sources.scratch import materialize

LINKS_PER_TASK = 250_000

_MAX_IN_MEMORY_BYTES = 32 << 20


def find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the (`src`, `dst`) pairs and return the smallest node in each node's component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def unite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find locally, linking each non-root node to the smallest node in its component."""
    for links in rebatch(batches, _MAX_IN_MEMORY_BYTES):
        nodes = pc.unique(pa.chunked_array(links.columns)).sort()
        roots = find_roots(
            len(nodes),
            *(pc.index_in(column, nodes).to_numpy() for column in links.columns),
        )
        children = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(children), "parent": nodes.take(roots[children])}
        )


def _halve_paths(forest: DataFrame) -> DataFrame:
    grandparents = (
        forest.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined_df = lookup_join(forest, grandparents, ["parent"])
    return joined_df.selectExpr("node", "coalesce(grandparent, parent) AS parent")


def _is_flat(forest: DataFrame) -> bool:
    node_roles = forest.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, is_child, is_parent)"
    )
    role_counts = node_roles.groupBy("node").agg(
        expr("sum(is_child) + max(is_parent) AS ties")
    )
    return role_counts.filter("ties > 1").count() == 0


def union_find(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Return each non-root `node` with the smallest node of its connected component as `parent`.

    `links` must have two non-null columns of the same orderable type.
    """
    links = materialize(links.toDF("node", "parent"), "links")
    num_partitions = links.count() // links_per_task + 1
    forest = materialize(
        links.coalesce(num_partitions).mapInArrow(unite, links.schema), "forest"
    )
    while not _is_flat(forest):
        partitioned_df = _halve_paths(forest).repartition(num_partitions, "node")
        forest = materialize(partitioned_df.mapInArrow(unite, links.schema), "forest")
    return forest
