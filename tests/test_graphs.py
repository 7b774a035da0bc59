"""Compare graph operators with brute-force references, with edges spread across partitions."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest

from bidlake.operators import graphs
from bidlake.operators.graphs import (
    NeighbourGraph,
    connected_components,
    k_core,
    page_rank,
)
from tests.builders import make_df


def test_connected_components_handles_long_chains_and_hubs(spark, configure):
    configure({"spark.sql.shuffle.partitions": "7"})
    rng = random.Random(1)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((2500, n) for n in range(2400, 2600)),
        (9, 9),
    ]
    edges += [(rng.randrange(100), rng.randrange(100)) for _ in range(60)] * 2

    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members)) for node, members in components.items() if len(members) > 1
    ]
    actual_df = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    assert sorted(actual_df.collect()) == sorted(expected)


@pytest.mark.parametrize("k", [2, 3, 9])
def test_k_core_matches_iterative_peeling(spark, monkeypatch, k):
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", 20)
    rng = random.Random(6)
    clique_edges = itertools.combinations(range(5), 2)
    strip_edges = [(n, n + step) for n in range(4, 14) for step in (1, 2)]
    random_edges = {tuple(sorted(rng.sample(range(100, 130), 2))) for _ in range(55)}
    edges = [*clique_edges, *strip_edges, *random_edges]

    core_edges, prev_count = edges, None
    while prev_count != len(core_edges):
        prev_count, degree = len(core_edges), Counter(itertools.chain(*core_edges))
        core_edges = [(a, b) for a, b in core_edges if min(degree[a], degree[b]) >= k]
    explicit_arcs = [
        arc for a, b in [*strip_edges, *random_edges] for arc in ((a, b), (b, a))
    ]
    members_df = make_df(
        spark, [(node, "clique") for node in range(5)], "node int, circle string"
    )
    shared_df = members_df.withColumnRenamed("node", "neighbour")
    graph = NeighbourGraph(
        make_df(spark, explicit_arcs, "node int, neighbour int"), members_df, shared_df
    )
    full_degree = Counter(itertools.chain(*edges))
    assert sorted(k_core(graph, k).collect()) == sorted(
        (n, full_degree[n], degree[n]) for n in degree
    )


def test_page_rank_matches_reference_power_iteration(spark):
    edges = [("hub", f"n{n}", n + 1) for n in range(8)] + [
        ("n1", "n2", 5),
        ("x", "y", 1),
    ]
    neighbours = defaultdict(dict)
    for a, b, weight in edges:
        neighbours[a][b] = neighbours[b][a] = weight
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(6):
        outflow = {
            node: scores[node] / sum(weights.values())
            for node, weights in neighbours.items()
        }
        scores = {
            node: 0.2 / len(scores)
            + 0.8 * sum(outflow[n] * weight for n, weight in weights.items())
            for node, weights in neighbours.items()
        }
    actual = page_rank(
        make_df(spark, edges, "a string, b string, weight int"), 6, 0.8
    ).collect()
    assert {row.node: row.score for row in actual} == pytest.approx(scores)
    assert all(row.degree == len(neighbours[row.node]) for row in actual)
