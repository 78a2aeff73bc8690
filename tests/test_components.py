"""Tests that connected components match a reference union-find implementation."""

import random

from ringrank.operators.components import connected_components
from ringrank.sources.literals import create_literal_df
from tests.support import collect_by_key


def union_find_components(edges):
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent if find_root(node) != node}


def compute_components(spark, edges):
    components_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    return collect_by_key(components_df, "node", "root")


def test_matches_union_find_on_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1999, spoke) for spoke in range(1000, 1400)),
        *((rng.randint(3000, 3300), rng.randint(3000, 3300)) for _ in range(200)),
        (5000, 5000),
        (-1, 5001),
        (5001, -1),
    ]
    assert compute_components(spark, edges) == union_find_components(edges)


def test_empty_graph_has_no_components(spark):
    assert compute_components(spark, []) == {}
