"""Connected components by iterative graph contraction.

This follows the randomised contraction of Bögeholz, Brand and Todor ("In-database connected component
analysis", ICDE 2020), with a stronger local step. At each level, the edges are shuffled by source node,
and every task computes the local components of each block of its edges. Conflicting root assignments between
blocks become the edges of the next, smaller graph. The number of levels grows with the logarithm of a
component's size, not with its diameter, and no task ever needs all edges of a high-degree node.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    struct,
    xxhash64,
)

from cabpulse.operators.skew import salted_join
from cabpulse.session import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BLOCK = 1_000_000


def connected_components(
    edges: DataFrame, block_edges: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``node`` and ``component`` for every node of the undirected ``edges`` (``source``, ``target``).

    ``component`` is an arbitrary node of the component. Nodes must not be null.
    Add a self-loop to include an isolated node in the result.
    """
    levels = []
    while not levels or not edges.isEmpty():
        contracted = checkpoint(_contract_edges(edges, len(levels), block_edges))
        levels.append(contracted.select("node", "component"))
        edges = contracted.select(
            col("component").alias("source"), explode("other_roots").alias("target")
        )

    labels = levels.pop()
    for level in reversed(levels):
        parent_labels = labels.toDF("component", "final")
        relabelled = salted_join(level, parent_labels, ["component"], "left")
        labels = checkpoint(
            relabelled.select("node", coalesce("final", "component").alias("component"))
        )
    return labels


def _contract_edges(edges: DataFrame, level: int, block_edges: int) -> DataFrame:
    """Assign each node a root as ``component``, and list its ``other_roots``, at most one per block."""
    reversed_edge = struct(col("target").alias("source"), col("source").alias("target"))
    symmetric_edges = (edges.distinct() if level else edges).select(
        inline(array(struct("source", "target"), reversed_edge))
    )

    # Rehash the ranks at each level so that a chain of ascending ids does not shrink one node at a time.
    # Sorting on both columns keeps the block boundaries deterministic across task retries.
    ranks = {
        f"{endpoint}_rank": xxhash64(endpoint, lit(level))
        for endpoint in ("source", "target")
    }
    sorted_edges = (
        symmetric_edges.hint("rebalance", "source")
        .sortWithinPartitions("source", "target")
        .withColumns(ranks)
    )

    node_type = edges.schema["source"].dataType.simpleString()
    roots = sorted_edges.mapInArrow(
        partial(_merge_blocks, block_edges=block_edges),
        f"node {node_type}, root {node_type}, is_source boolean",
    )
    # Prefer the root from the block with the node's outgoing edges, which keeps the edge count from growing.
    nodes = roots.groupBy("node").agg(
        F.max(struct("is_source", "root"))["root"].alias("component"),
        collect_set("root").alias("roots"),
    )
    return nodes.select(
        "node",
        "component",
        array_remove("roots", col("component")).alias("other_roots"),
    )


def _merge_blocks(
    batches: Iterator[pa.RecordBatch], block_edges: int
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, block_edges):
            pending.append(batch.slice(start, block_edges))
            if sum(chunk.num_rows for chunk in pending) >= block_edges:
                yield _merge_block(pa.Table.from_batches(pending))
                pending = []
    if pending:
        yield _merge_block(pa.Table.from_batches(pending))


def _merge_block(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node of its component within the block."""
    endpoints = (
        pa.chunked_array(edges["source"].chunks + edges["target"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["source_rank"].to_numpy(), edges["target_rank"].to_numpy()]
    )

    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    sources, targets = np.split(np.argsort(rank_order)[codes], 2)
    is_source = np.bincount(sources, minlength=len(nodes)) > 0
    roots = min_component_labels(sources, targets, len(nodes))
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(roots), "is_source": is_source}
    )


def min_component_labels(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the smallest node of their component, by hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[sources] != roots[targets]).any():
        sources = roots[sources[unmerged]]
        targets = roots[targets[unmerged]]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots
