"""Building blocks for a similarity join that never materializes the full list of pairs.

Exact duplicates are collapsed into one *item*. In a large bucket of near-duplicates, the items within half the
distance threshold of the centroid form a *core*: the triangle inequality guarantees that they are all linked, so
they need no pairwise comparison. All other candidates are compared in *tiles*, each a pair of bounded-size blocks,
which spreads a large group across many tasks. For each item, cores and tiles emit only its link count and one
item it is connected to. The connected components of those edges are the clusters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from cabpulse.operators.components import connected_components, min_component_labels
from cabpulse.operators.skew import salted_join
from cabpulse.session import materialize_lookup

# Takes a tile, the row indices of its two blocks and a candidate pair mask; returns the row indices of linked pairs.
PairComparator = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]

TILES_PER_OUTPUT_BATCH = 1_000

# Sample size for estimating a centroid, as a fraction of a block. The centroid affects only speed, not the links.
CENTROID_SAMPLE_FRACTION = 1 / 8

# Safety margin on the core radius, so that floating-point error never creates a false link.
ROUNDING_TOLERANCE = 1e-9


def deduplicate_by_fingerprint(records_df: DataFrame) -> DataFrame:
    """Materialize one row per ``fingerprint`` with its minimum ``key``, count of ``copies`` and a unique ``node`` ID.

    All other columns of ``records_df`` are kept and must be functionally dependent on the fingerprint.
    """
    other_columns = [
        first(name).alias(name)
        for name in records_df.drop("key", "fingerprint").columns
    ]
    grouped = records_df.where(col("fingerprint").isNotNull()).groupBy("fingerprint")
    items_df = grouped.agg(
        F.min("key").alias("key"), count("*").alias("copies"), *other_columns
    )
    return materialize_lookup(
        items_df.withColumn("node", monotonically_increasing_id())
    )


def find_dense_cores(
    items_df: DataFrame,
    centroid_fn: Callable[[pa.RecordBatch], bytes],
    is_close: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Materialize ``node``, ``copies`` and ``core`` for the items close to the centroid of a large bucket.

    Items are bucketed by ``anchor``, and a bucket is large if its ``room`` sums to more than one block. ``is_close``
    receives items with their ``centre`` and must be exact: any two items close to the same centroid count as linked.
    """
    large_buckets_df = materialize_lookup(
        items_df.groupBy("anchor")
        .agg(F.sum("room").alias("blocks"))
        .where(col("blocks") > 1)
    )
    columns = "node", "copies", col("anchor").alias("core")
    if large_buckets_df.isEmpty():
        return items_df.select(*columns).limit(0)

    def estimate_centroid(sample: pa.Table) -> pa.Table:
        return pa.table(
            {
                "anchor": sample["anchor"][:1],
                "centre": [centroid_fn(pa.concat_batches(sample.to_batches()))],
            }
        )

    def filter_close_items(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["node", "copies", "anchor"]).filter(is_close(batch))

    bucket_items_df = salted_join(items_df, large_buckets_df, ["anchor"])
    sample_df = bucket_items_df.where(
        pmod(xxhash64("node", "anchor"), ceil(col("blocks") / CENTROID_SAMPLE_FRACTION))
        == 0
    )
    centroids_df = materialize_lookup(
        sample_df.groupBy("anchor").applyInArrow(
            estimate_centroid, "anchor bigint, centre binary"
        )
    )
    core_items_df = salted_join(items_df, centroids_df, ["anchor"]).mapInArrow(
        filter_close_items, "node bigint, copies bigint, anchor bigint"
    )
    return materialize_lookup(core_items_df.select(*columns))


def compute_core_links(cores_df: DataFrame) -> DataFrame:
    """Return the ``n_links`` and ``root`` of each ``node`` within its core."""
    totals_df = materialize_lookup(
        cores_df.groupBy("core").agg(
            F.sum("copies").alias("total"), F.min("node").alias("root")
        )
    )
    n_links = (col("total") - col("copies")).alias("n_links")
    return salted_join(cores_df, totals_df, ["core"]).select("node", n_links, "root")


def build_block_group(
    group_key: Column | str, core: Column, n_blocks: Column
) -> Column:
    """Build a struct for the items sharing a ``group_key`` and a nullable ``core``, split into ``n_blocks`` blocks."""
    fields = {
        "id": xxhash64(group_key, core),
        "is_core": core.isNotNull(),
        "pieces": n_blocks.cast("bigint"),
    }
    return struct(*[value.alias(field) for field, value in fields.items()])


def compare_in_tiles(items_df: DataFrame, compare: PairComparator) -> DataFrame:
    """Compare each item in a block ``group`` with the items of all its ``partners``, an array of block groups.

    Pairs in the same ``core`` are skipped. Returns ``node``, ``n_links`` and ``root`` per linked item and tile.
    """
    replicated_df = items_df.withColumn("partner", explode("partners")).drop("partners")
    replicated_df = replicated_df.where(
        ~col("group.is_core") | (col("group.id") != col("partner.id"))
    )
    replicated_df = replicated_df.withColumn(
        "piece", explode(sequence(lit(0), col("partner.pieces") - 1))
    )
    item_block = xxhash64("group.id", pmod(xxhash64("node"), "group.pieces"))
    partner_block = xxhash64("partner.id", "piece")
    replicated_df = replicated_df.withColumns(
        {
            "block": item_block,
            "low": least(item_block, partner_block),
            "high": greatest(item_block, partner_block),
        }
    )
    tiles_df = replicated_df.drop("group", "partner", "piece").repartition(
        "low", "high"
    )
    tiles_df = tiles_df.sortWithinPartitions("low", "high", "node")
    return tiles_df.mapInArrow(
        partial(_link_tiles, compare=compare),
        "node bigint, n_links bigint, root bigint",
    )


def assign_clusters(
    records_df: DataFrame, items_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Return each record's ``key``, the minimum key in its cluster as ``leader``, and ``n_links``.

    ``n_links`` counts the other records directly linked to it, including its exact duplicates.
    """
    links_df = materialize_lookup(links_df)
    edges_df = links_df.where(col("node") != col("root")).select(
        links_df.node.alias("source"), links_df.root.alias("target")
    )
    components_df = connected_components(edges_df.distinct())
    nodes = links_df.unionByName(components_df, allowMissingColumns=True).groupBy(
        "node"
    )
    nodes = nodes.agg(
        F.sum("n_links").alias("n_links"), F.max("component").alias("component")
    )

    all_items_df = items_df.select("node", "fingerprint", "key", "copies").join(
        nodes, "node", "left"
    )
    all_items_df = all_items_df.select(
        "fingerprint",
        "key",
        coalesce("component", "node").alias("component"),
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    linked_df = materialize_lookup(all_items_df.where(col("n_links") > 0))
    leaders_df = materialize_lookup(
        linked_df.groupBy("component").agg(F.min("key").alias("leader"))
    )
    clusters_df = salted_join(linked_df.drop("key"), leaders_df, ["component"])
    return salted_join(
        records_df.select("key", "fingerprint"), clusters_df, ["fingerprint"], "left"
    ).select(
        "key",
        coalesce("leader", "key").alias("leader"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], compare: PairComparator
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for tile in _regroup_by_tile(batches):
        if tile.num_rows > 1 and (links := _link_tile(tile, compare)) is not None:
            buffer.append(links)
        if len(buffer) == TILES_PER_OUTPUT_BATCH:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _link_tile(tile: pa.RecordBatch, compare: PairComparator) -> pa.RecordBatch | None:
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    candidate_mask = (
        left[:, None] < right if low == high else np.ones((len(left), len(right)), bool)
    )
    if tile["core"].null_count < tile.num_rows:
        # A null core becomes NaN, and NaN != NaN, so pairs of items without a core remain candidates.
        cores = tile["core"].dictionary_encode().indices.to_numpy(zero_copy_only=False)
        candidate_mask &= cores[left, None] != cores[right]
    sources, targets = compare(tile, left, right, candidate_mask)
    if not len(sources):
        return None

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.bincount(sources, copies[targets], len(nodes)) + np.bincount(
        targets, copies[sources], len(nodes)
    )
    roots = nodes[min_component_labels(sources, targets, len(nodes))]
    return pa.record_batch(
        {"node": nodes, "n_links": n_links.astype(np.int64), "root": roots}
    ).filter(n_links > 0)


def _regroup_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches into one batch per tile."""
    slices, current_key = [], None
    for batch in batches:
        lows = batch["low"].to_numpy()
        highs = batch["high"].to_numpy()
        boundaries = (
            np.flatnonzero((lows[1:] != lows[:-1]) | (highs[1:] != highs[:-1])) + 1
        )
        for start, stop in pairwise(
            [0, *boundaries, batch.num_rows] if batch.num_rows else []
        ):
            if slices and (lows[start], highs[start]) != current_key:
                yield pa.concat_batches(slices)
                slices = []
            current_key = lows[start], highs[start]
            slices.append(batch.slice(start, stop - start))
    if slices:
        yield pa.concat_batches(slices)
