"""Test connected components against a reference union-find implementation."""

from __future__ import annotations

import random

import pytest

from cabpulse.operators.components import EDGES_PER_BLOCK, connected_components
from tests.support import frame, collect_sorted_rows


def group_by_label(labels):
    groups = {}
    for node, label in labels:
        groups.setdefault(label, []).append(node)
    return sorted(map(sorted, groups.values()))


def union_find(edges):
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for source, target in edges:
        parent[find_root(source)] = find_root(target)
    return [(node, find_root(node)) for node in list(parent)]


@pytest.mark.parametrize("block_edges", [EDGES_PER_BLOCK, 200])
def test_matches_union_find_on_chains_hubs_self_loops_and_duplicate_edges(
    spark, block_edges
):
    rng = random.Random(5)
    random_nodes = rng.sample(range(10_000, 20_000), 1000)
    edges = [(node, node + 1) for node in range(1000)] + list(
        zip(random_nodes, random_nodes[1:])
    )
    edges += [(-1, -spoke) for spoke in range(2, 1000)] + [
        (5000, 5000),
        (5001, 5002),
        (5002, 5001),
        (5001, 5002),
    ]
    edges += [
        (rng.randrange(6000, 6900), rng.randrange(6000, 6900)) for _ in range(500)
    ]
    components_df = connected_components(
        frame(spark, "source bigint, target bigint", edges), block_edges
    )
    assert group_by_label(collect_sorted_rows(components_df)) == group_by_label(
        union_find(edges)
    )
