"""Document self-join on the Jaccard similarity of word shingles, using an LSH forest.

1. Compute a signature for every text in one pass. Texts with identical shingles are deduplicated into one item.
2. Group the paths by their shortest searched prefix to find subtries that contain more than one item.
   This shuffles only integers, and all other items need no further comparison.
3. Co-locate items that share subtries in the same block, capacity permitting. A text is shuffled once per
   block in which it may have a candidate (usually once in total), rather than once per tree or per candidate.
4. Each tile searches the tries of its two blocks and verifies the matches on the full shingle sets. In a dense
   cluster of near duplicates, each text is instead verified once against the cluster's consensus shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from cabpulse.llm.linking import (
    ROUNDING_TOLERANCE,
    build_block_group,
    compare_in_tiles,
    compute_core_links,
    deduplicate_by_fingerprint,
    find_dense_cores,
    assign_clusters,
)
from cabpulse.llm.lsh_forest import (
    TREE_DEPTH,
    DIGIT_BITS,
    LSHForest,
    compute_shingle_sets,
)
from cabpulse.llm.sieve import split_by_possible_match
from cabpulse.llm.texts import (
    document_key,
    to_list_array,
    expand_run_lengths,
    iter_text_blocks,
    sanitized_text,
)
from cabpulse.operators.skew import find_hot_keys, salted_join
from cabpulse.session import materialize_lookup

MATRIX_COLUMNS = 2_048

# Per-pair and per-shingle cost of intersecting two sorted sets, measured in matmul scalar multiplications.
PAIR_COST = 100_000
SHINGLE_COST = 500


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Join settings, including the similarity threshold and the target recall for pairs exactly at it.

    A block holds about ``block_items`` texts or ``block_shingles`` shingles. Neither setting affects the result.
    """

    threshold: float = 0.8
    words_per_shingle: int = 5
    recall: float = 0.99999
    trees: int = 32
    seed: int = 0
    block_items: int = 512
    block_shingles: int = 1_000_000


def jaccard_join(
    docs: DataFrame, settings: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for every row.

    Texts are lowercased and split on ASCII whitespace, and a text shorter than a shingle forms a single shingle.
    ``n_links`` counts the other rows at or above the threshold, including exact duplicates. ``class_id`` is the
    lowest id in the connected component, and ``kept`` flags the document with that id.

    Texts that are null or have no words are never linked. Repeated rows are treated as exact duplicates and get
    the same result, different texts sharing an id are separate documents, and null ids sort last. All other columns
    are dropped. Cost is linear in the number of exact or very close duplicates of a text. Only large groups of
    candidates near the threshold need quadratic work, which is distributed evenly across tiles.
    """
    is_kept = col("key") == col("leader")
    clusters = _cluster_documents(docs, settings)
    return clusters.select(
        "key.doc_id",
        col("leader.doc_id").alias("class_id"),
        "n_links",
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one unchanged row per cluster: the one with the lowest id."""
    linked = _cluster_documents(docs, settings).where(col("n_links") > 0)
    linked = materialize_lookup(
        linked.select("key", (col("key") == col("leader")).alias("leads")).distinct()
    )
    candidates, unmatched = split_by_possible_match(
        docs.select(document_key().alias("key"), struct("*").alias("row")),
        linked,
        "key",
    )
    representatives = candidates.join(
        linked.where("leads"), "key", "left_semi"
    ).dropDuplicates(["key"])
    return (
        unmatched.union(candidates.join(linked, "key", "left_anti"))
        .union(representatives)
        .select("row.*")
    )


def _cluster_documents(docs: DataFrame, settings: JaccardJoinConfig) -> DataFrame:
    forest = LSHForest(
        settings.trees, settings.threshold, settings.recall, settings.seed
    )
    texts = docs.select(document_key().alias("key"), sanitized_text())
    schema = f"key {texts.schema['key'].dataType.simpleString()}, fingerprint binary, size bigint, paths array<bigint>"
    members = materialize_lookup(
        texts.mapInArrow(
            partial(_compute_signature_batches, forest=forest, settings=settings),
            schema,
        )
    )
    items = deduplicate_by_fingerprint(members)

    leaves = _find_shared_subtries(items, forest)
    # Any blocking finds the same links. Anchoring on the lowest node in a shared subtrie co-locates near duplicates.
    anchored = (
        leaves.groupBy("node").agg(F.min("least").alias("anchor")).join(items, "node")
    )
    block_fraction = greatest(
        col("size") / settings.block_shingles, lit(1 / settings.block_items)
    )
    anchored = materialize_lookup(
        anchored.select(
            "node", "anchor", block_fraction.alias("room"), "key", "copies", "paths"
        )
    )
    candidate_texts, _ = split_by_possible_match(texts, anchored, "key")
    candidates = materialize_lookup(
        anchored.join(candidate_texts.dropDuplicates(["key"]), "key").drop("key")
    )

    compute_centroid = partial(_compute_consensus_shingles, settings=settings)
    is_near = partial(_is_near_centroid, settings=settings)
    cores = find_dense_cores(candidates.drop("paths"), compute_centroid, is_near)
    assignments = _assign_comparison_groups(
        leaves,
        candidates.select("node", "anchor", "room").join(
            cores.drop("copies"), "node", "left"
        ),
    )
    grouped_candidates = candidates.drop("anchor", "room").join(assignments, "node")
    links = compare_in_tiles(
        grouped_candidates, partial(_similar_pairs, forest=forest, settings=settings)
    )
    return assign_clusters(members, items, links.unionByName(compute_core_links(cores)))


def _find_shared_subtries(items: DataFrame, forest: LSHForest) -> DataFrame:
    """Return one row per item and shared ``subtrie``, with the subtrie's lowest node as ``least``."""
    prefixes = [
        xxhash64(
            lit(tree), shiftright(col("paths")[tree], (TREE_DEPTH - depth) * DIGIT_BITS)
        )
        for tree, depth in enumerate(forest.depths)
    ]
    leaves = items.select("node", explode(array(*prefixes)).alias("subtrie"))
    subtries = leaves.groupBy("subtrie").agg(
        F.min("node").alias("least"), count("*").alias("leaves")
    )
    shared_subtries = materialize_lookup(
        subtries.where(col("leaves") > 1).drop("leaves")
    )
    candidates, _ = split_by_possible_match(leaves, shared_subtries, "subtrie")
    return materialize_lookup(
        salted_join(candidates, shared_subtries, find_hot_keys(leaves, ["subtrie"]))
    )


def _assign_comparison_groups(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``group`` and collect the groups it shares a subtrie with as ``partners``."""
    nodes = materialize_lookup(nodes.withColumn("name", xxhash64("anchor", "core")))
    large_groups = (
        nodes.groupBy("name")
        .agg(ceil(F.sum("room")).alias("pieces"))
        .where(col("pieces") > 1)
    )
    group = build_block_group("anchor", col("core"), coalesce("pieces", lit(1))).alias(
        "group"
    )
    node_groups = salted_join(
        nodes, materialize_lookup(large_groups), ["name"], "left"
    ).select("node", "core", group)

    leaf_groups = materialize_lookup(leaves.drop("least").join(node_groups, "node"))
    subtrie_groups = materialize_lookup(
        leaf_groups.groupBy("subtrie").agg(
            sort_array(collect_set("group")).alias("groups")
        )
    )
    by_node = salted_join(leaf_groups, subtrie_groups, ["subtrie"]).groupBy(
        "node", "core", "group"
    )
    return by_node.agg(array_distinct(flatten(collect_set("groups"))).alias("partners"))


def _compute_consensus_shingles(
    sample: pa.RecordBatch, settings: JaccardJoinConfig
) -> bytes:
    """Return the shingles that occur in more than half of the sampled texts."""
    shingle_sets = compute_shingle_sets(sample["text"], settings.words_per_shingle)
    shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return shingles[2 * counts > len(shingle_sets)].tobytes()


def _is_near_centroid(batch: pa.RecordBatch, settings: JaccardJoinConfig) -> np.ndarray:
    """Return whether each text's Jaccard distance to its ``centre`` is less than half the maximum for a link."""
    similarities = []
    for block in iter_text_blocks([batch]):
        for shingles, centroid_bytes in zip(
            compute_shingle_sets(block["text"], settings.words_per_shingle),
            block["centre"],
        ):
            centroid = np.frombuffer(centroid_bytes.as_py(), np.uint64)
            intersection = _intersection_size_by_search(centroid, shingles)
            similarities.append(
                intersection / (len(centroid) + len(shingles) - intersection)
            )
    return np.array(similarities) > (1 + settings.threshold) / 2 + ROUNDING_TOLERANCE


def _compute_signature_batches(
    batches: Iterator[pa.RecordBatch], forest: LSHForest, settings: JaccardJoinConfig
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        shingle_sets = compute_shingle_sets(block["text"], settings.words_per_shingle)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ]
        paths = np.concatenate([forest.paths(shingles) for shingles in shingle_sets])
        yield pa.record_batch(
            {
                "key": block["key"],
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "size": [len(shingles) for shingles in shingle_sets],
                "paths": to_list_array(
                    np.arange(len(shingle_sets) + 1) * settings.trees, paths
                ),
            }
        )


def _similar_pairs(
    tile: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
    wanted: np.ndarray,
    forest: LSHForest,
    settings: JaccardJoinConfig,
) -> tuple[np.ndarray, np.ndarray]:
    paths = tile["paths"].flatten().to_numpy().reshape(tile.num_rows, -1)
    rows, columns = np.nonzero(forest.match(paths[left], paths[right], wanted))
    left_idx, right_idx = left[rows], right[columns]

    shingle_sets = compute_shingle_sets(tile["text"], settings.words_per_shingle)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    pairwise_cost = PAIR_COST * len(left_idx) + SHINGLE_COST * sizes[left_idx].sum()
    matrix = (
        _intersection_sizes_by_matmul(shingle_sets, left, right, pairwise_cost)
        if len(left_idx) > len(shingle_sets)
        else None
    )
    if matrix is None:
        intersections = np.array(
            [
                _intersection_size_by_search(shingle_sets[i], shingle_sets[j])
                for i, j in zip(left_idx, right_idx)
            ],
            np.int64,
        )
    else:
        intersections = matrix[rows, columns]
    is_similar = (
        intersections / (sizes[left_idx] + sizes[right_idx] - intersections)
        >= settings.threshold
    )
    return left_idx[is_similar], right_idx[is_similar]


def _intersection_size_by_search(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)


def _intersection_sizes_by_matmul(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, max_cost: int
) -> np.ndarray | None:
    """Compute all pairwise intersection sizes by matrix multiplication, or return None if it exceeds ``max_cost``."""
    set_idx, _ = expand_run_lengths(
        np.array([len(shingles) for shingles in shingle_sets])
    )
    shingles = np.concatenate(shingle_sets)
    order = shingles.argsort()
    set_idx, shingles = set_idx[order], shingles[order]
    is_duplicate = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_idx = set_idx[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    num_columns = columns.max(initial=-1) + 1
    if len(left) * len(right) * num_columns > max_cost:
        return None

    intersections = np.zeros((len(left), len(right)))
    for start in range(0, num_columns, MATRIX_COLUMNS):
        chunk = slice(*columns.searchsorted([start, start + MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(shingle_sets), min(MATRIX_COLUMNS, num_columns - start)), np.float32
        )
        incidence[set_idx[chunk], columns[chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections
