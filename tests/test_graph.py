"""Validate connected components and hop counts against a breadth-first search."""

import random
from collections import defaultdict

import pytest

from ardoise.operators.graph import connected_components, hops_from_root
from tests.compare import collect_sorted_tuples


def breadth_first_search(edges):
    """Map each node to its component root and its hop count from that root."""
    neighbours, visited = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(neighbours):
        frontier, hops = {root} - visited.keys(), 0
        while frontier:
            visited |= dict.fromkeys(frontier, (root, hops))
            frontier, hops = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - visited.keys(), hops + 1
    return visited


def make_mixed_graph(chain_length):
    """Build an edge list with a shuffled chain, a star, random edges, a self-loop and a duplicate edge."""
    rng = random.Random(2)
    chain = rng.sample(range(1000, 2000), chain_length)
    random_edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(50)]
    star_edges = [(3000, leaf) for leaf in range(2900, 3100)]
    return [
        *zip(chain, chain[1:]),
        *star_edges,
        *random_edges,
        (500, 500),
        *[(7, 8)] * 2,
    ]


@pytest.mark.parametrize("edges_per_task", [1_000_000, 16])
def test_connected_components_match_bfs(spark, edges_per_task):
    edges = make_mixed_graph(chain_length=300)
    roots_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_task
    )
    assert collect_sorted_tuples(roots_df) == sorted(
        (node, root)
        for node, (root, _) in breadth_first_search(edges).items()
        if node != root
    )


def test_string_nodes_are_ordered_by_code_point(spark):
    edges_df = spark.createDataFrame(
        [("😀", "ﬁ"), ("b", "Z"), ("b", "_")], "a string, b string"
    )
    assert collect_sorted_tuples(connected_components(edges_df)) == [
        ("_", "Z"),
        ("b", "Z"),
        ("😀", "ﬁ"),
    ]


@pytest.mark.parametrize("edges_per_task, chain_length", [(1_000_000, 300), (6, 9)])
def test_hop_counts_match_bfs(spark, edges_per_task, chain_length):
    edges = make_mixed_graph(chain_length)
    expected = breadth_first_search(edges)
    edges_df = spark.createDataFrame(
        [(a, b, expected[a][0]) for a, b in edges], "a bigint, b bigint, root bigint"
    )
    assert collect_sorted_tuples(hops_from_root(edges_df, edges_per_task)) == sorted(
        (node, n) for node, (_, n) in expected.items()
    )
