"""Connected components, k-cores and PageRank over an edge list DataFrame.

Every step is an aggregation or a `lookup_join`, so a high-degree node's edges are never collected
in one task. Between iterations the graph is checkpointed to shared scratch storage, which survives
executor loss. Each task also iterates locally over the edges in its partition, which avoids many
shuffles on long chains.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from bidlake.operators.joins import lookup_join, lookup_join_non_null
from bidlake.operators.reuse import shared, union_all
from bidlake.sources.scratch import materialize, scratch_folder

EDGES_PER_TASK = 250_000
MAX_EDGES_IN_MEMORY = 1_000_000
RANK_CHECKPOINT_INTERVAL = 5


def _iter_edge_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a partition's edges as Arrow tables of bounded size."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= MAX_EDGES_IN_MEMORY:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _task_count(edges: DataFrame) -> int:
    """Return the partition count. Larger partitions resolve more of a chain per iteration."""
    return edges.count() // EDGES_PER_TASK + 1


def _index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of the first two columns, and both columns as indices."""
    endpoints = edges.columns[:2]
    nodes = pc.unique(
        pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks)
    ).sort()
    src, dst = (pc.index_in(endpoint, nodes).to_numpy() for endpoint in endpoints)
    return nodes, src, dst


def _iterate_until_converged(
    edges: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    find_unconverged: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Repeat `step` until `find_unconverged` returns no rows, keeping only the last checkpoint."""
    folder = scratch_folder(edges.sparkSession, "graph")
    edges = materialize(edges, "edges", folder / "edges")
    while not find_unconverged(edges).isEmpty():
        previous_folder = folder
        folder = scratch_folder(edges.sparkSession, "graph")
        edges = materialize(step(edges), "edges", folder / "edges")
        previous_folder.remove()
    return edges


def _collapse_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk's edges with an edge from each node to its local component's minimum."""
    for edges in _iter_edge_chunks(batches):
        nodes, src, dst = _index_nodes(edges)
        root = np.arange(len(nodes))
        while not np.array_equal(root[src], root[dst]):
            endpoint_roots = root[src], root[dst]
            np.minimum.at(
                root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while not np.array_equal(root, next_root := root[root]):
                root = next_root
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(non_roots), "parent": nodes.take(root[non_roots])}
        )


def _collapse_partitions(links: DataFrame) -> DataFrame:
    links = links.filter("node <> parent").distinct()
    return links.mapInArrow(_collapse_to_stars, links.schema.toNullable())


def _star_step(links: DataFrame) -> DataFrame:
    """Run one large-star and one small-star pass over edges from a node to a smaller parent."""
    grandparents = links.groupBy(col("node").alias("above")).agg(
        F.min("parent").alias("least")
    )
    reparented = lookup_join(
        links.withColumnRenamed("parent", "above"), grandparents, ["above"]
    )
    reparented = shared(
        reparented.selectExpr("node", "coalesce(least, above) AS parent"),
        "node",
        "parent",
    )
    min_parents = reparented.groupBy("node").agg(F.min("parent").alias("least"))
    return _collapse_partitions(
        lookup_join(reparented, min_parents, ["node"], "inner").selectExpr(
            "IF(parent = least, node, parent) AS node", "least AS parent"
        )
    )


def _find_non_star_nodes(links: DataFrame) -> DataFrame:
    """Return the nodes that have multiple parents, or both a parent and children."""
    roles = links.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, is_child, is_parent)"
    )
    role_counts = roles.groupBy("node").agg(
        expr("sum(is_child) + max(is_parent) AS ties")
    )
    return role_counts.filter("ties > 1")


def link_by(rows: DataFrame, node: str, keys: Sequence[str]) -> DataFrame:
    """Build edges connecting nodes that have the same values in the `keys` columns.

    Each node is linked only to its group's minimum node, so a group of n produces n edges.
    """
    min_nodes = rows.groupBy(*keys).agg(F.min(node).alias("_least"))
    return lookup_join(rows, min_nodes, keys, "inner").select(node, "_least")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by its minimum node.

    `edges` has two columns. Uses the algorithm from Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), whose iteration count is logarithmic in the chain length.
    """
    stars = _iterate_until_converged(
        _collapse_partitions(edges.toDF("node", "parent")),
        _star_step,
        _find_non_star_nodes,
    )
    roots = stars.selectExpr("parent AS node", "parent").distinct()
    return stars.unionByName(roots).withColumnRenamed("parent", "component")


@dataclass(frozen=True)
class NeighbourGraph:
    """An undirected graph in which the nodes of a circle share one adjacency list.

    A clique of n nodes then takes 2n rows instead of n squared. Each neighbour appears in either
    the node's own list or its circle's list. A node's own entry in its circle's list is ignored.

    Attributes:
        own: Per-node adjacency lists, as `node` and `neighbour`.
        circles: `node` and `circle`, for nodes assigned to a circle.
        shared: Per-circle adjacency lists, as `circle` and `neighbour`.
    """

    own: DataFrame
    circles: DataFrame
    shared: DataFrame

    def with_count(self, nodes: DataFrame, among: DataFrame | None = None) -> DataFrame:
        """Add a `count` of each node's adjacency list entries, optionally restricted to `among`."""
        for key, adjacency in (("node", self.own), ("circle", self.shared)):
            if among is not None:
                adjacency = lookup_join(
                    adjacency, among.toDF("neighbour"), ["neighbour"], "left_semi"
                )
            nodes = lookup_join_non_null(
                nodes, adjacency.groupBy(key).count().toDF(key, f"by_{key}"), [key]
            )
        count = zeroifnull("by_node") + zeroifnull("by_circle")
        return nodes.withColumn("count", count).drop("by_node", "by_circle")

    def degrees(self) -> DataFrame:
        """Return each `node` with its `circle` and `degree`."""
        nodes = union_all([self.own.select("node"), self.circles]).groupBy("node")
        node_counts = self.with_count(nodes.agg(F.max("circle").alias("circle")))
        self_loops = self.shared.selectExpr(
            "neighbour AS node", "circle", "1 AS itself"
        )
        return lookup_join(node_counts, self_loops, ["node", "circle"]).selectExpr(
            "node", "circle", "count - coalesce(itself, 0) AS degree"
        )


def _peel(edges: pa.Table, k: int) -> pa.RecordBatch:
    """Return the nodes whose degree falls below k when pruning within this chunk of edges.

    Local pruning is safe because removals in other chunks can only lower degrees further.
    """
    nodes, src, dst = _index_nodes(edges)
    degree = np.zeros(len(nodes), np.int64)
    degree[src], degree[dst] = edges["node_degree"], edges["neighbour_degree"]
    while (prune_mask := degree[dst] < k).any():
        np.subtract.at(degree, src[prune_mask], 1)
        src, dst = src[~prune_mask], dst[~prune_mask]
    return pa.record_batch({"node": nodes.filter(degree < k)})


def _find_nodes_to_prune(
    graph: NeighbourGraph, active_nodes: DataFrame, k: int
) -> DataFrame:
    """Return the nodes with degree below k, plus cascading removals found within each partition."""

    def peel_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_peel(chunk, k) for chunk in _iter_edge_chunks(batches))

    low_degree = active_nodes.filter(col("live") < 3 * k).select("node", "live")
    edges = graph.own
    for endpoint in ("node", "neighbour"):
        edges = lookup_join(
            edges, low_degree.toDF(endpoint, f"{endpoint}_degree"), [endpoint], "inner"
        )
    below_k = low_degree.filter(col("live") < k).select("node")
    partitioned = edges.repartition(_task_count(graph.own), "node")
    return below_k.union(
        partitioned.mapInArrow(peel_partition, below_k.schema)
    ).distinct()


def k_core(graph: NeighbourGraph, k: int) -> DataFrame:
    """Compute the k-core, the largest subgraph in which every node has at least `k` neighbours.

    Returns each core `node` with its `degree` in the full graph and its `core_degree`. Adjacency
    lists are never rewritten: an iteration only decrements the degrees of pruned nodes' neighbours.
    """
    active_nodes = materialize(
        graph.degrees().withColumn("live", col("degree")), "nodes"
    )
    while not active_nodes.filter(col("live") < k).isEmpty():
        pruned = materialize(_find_nodes_to_prune(graph, active_nodes, k), "removed")
        remaining = graph.with_count(
            active_nodes.join(pruned, "node", "left_anti"), among=pruned
        )
        active_nodes = materialize(
            remaining.withColumn("live", expr("live - count")).drop("count"), "nodes"
        )
    return active_nodes.selectExpr("node", "degree", "live AS core_degree")


def page_rank(edges: DataFrame, num_iterations: int, damping: float) -> DataFrame:
    """Return each `node` with its `degree` and weighted PageRank `score` after `num_iterations`.

    `edges` has two node columns and a positive weight, with one row per undirected edge.
    """
    edges = materialize(edges.toDF("a", "b", "weight"), "edges")
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", "weight")
    totals = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.sum("weight").alias("total")
    )
    # Shuffle numeric IDs instead of names. Materialize them so they stay stable across iterations.
    nodes = materialize(totals.withColumn("id", monotonically_increasing_id()), "nodes")
    for endpoint in ("a", "b"):
        node_ids = nodes.selectExpr(
            f"node AS {endpoint}", f"id AS {endpoint}_id", f"total AS {endpoint}_total"
        )
        edges = lookup_join(edges, node_ids, [endpoint], "inner")
    both_directions = (
        "stack(2, a_id, b_id, weight / a_total, b_id, a_id, weight / b_total)"
    )
    transitions = materialize(
        edges.selectExpr(f"{both_directions} AS (id, target, share)"), "arcs"
    )

    uniform_score = 1 / max(nodes.count(), 1)
    scores = nodes.select("id", lit(uniform_score).alias("score"))
    score = (1 - damping) * uniform_score + damping * expr("sum(score * share)")
    for iteration in range(1, num_iterations + 1):
        contributions = lookup_join(transitions, scores, ["id"], "inner").groupBy(
            "target"
        )
        scores = contributions.agg(score.alias("score")).withColumnRenamed(
            "target", "id"
        )
        if iteration % RANK_CHECKPOINT_INTERVAL == 0 and iteration < num_iterations:
            scores = materialize(scores, "scores")
    return nodes.join(scores, "id").select("node", "degree", "score")
