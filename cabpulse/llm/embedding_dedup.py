"""Near-duplicate embedding detection with Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each hash table projects the vectors
onto a few Gaussian directions and quantizes the results, so nearby vectors tend to share a bucket. Candidates
within a bucket are verified by exact cosine similarity. A pair is counted only in the first table where it
collides, so pairs never need deduplicating. Oversized buckets are split into tiles, and vectors in a dense
cluster are each checked once against its centroid instead of pairwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    forall,
    lit,
    posexplode,
    size,
    struct,
    when,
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
from cabpulse.llm.texts import to_list_array
from cabpulse.operators.skew import salted_join
from cabpulse.session import materialize_lookup

BLOCK_VECTORS = 1_024

# Each table uses enough projections that a vector shares its bucket with about this many unrelated vectors.
MAX_BUCKET_FALSE_POSITIVES = 256
CELL_WIDTH_IN_RADII = 4
MIN_RADIUS = 0.01

# Projection inputs are rounded to multiples of this step, so their dot products are exact in double precision.
# This keeps bucket assignment deterministic across machines and retries, regardless of summation order.
QUANTIZATION_STEP = 2.0**-16


class PStableLSH:
    """LSH with enough hash tables that a pair exactly at the threshold collides with probability ``recall``."""

    def __init__(
        self, num_vectors: int, threshold: float, recall: float, seed: int
    ) -> None:
        radius = max(math.sqrt(2 - 2 * threshold), MIN_RADIUS)
        self.cell = CELL_WIDTH_IN_RADII * radius
        self.seed = seed
        p_near, p_far = (
            _collision_probability(self.cell / distance)
            for distance in (radius, math.sqrt(2))
        )
        self.projections = max(
            1,
            math.ceil(
                math.log(MAX_BUCKET_FALSE_POSITIVES / max(num_vectors, 1), p_far)
            ),
        )
        self.count = math.ceil(
            math.log1p(-recall) / math.log1p(-(p_near**self.projections))
        )
        self._drawn: dict[int, tuple[np.ndarray, ...]] = {}

    def buckets(self, vectors: np.ndarray, tables: int) -> np.ndarray:
        """Return each vector's bucket in the first ``tables`` tables. Buckets are distinct per table and dimension."""
        directions, shifts, multipliers, salts = (
            values[:tables] for values in self._functions(vectors.shape[1])
        )
        unit_vectors = _quantize(vectors / _l2_norms(vectors)[:, None])
        cells = np.floor(
            (np.tensordot(unit_vectors, directions, (1, 2)) + shifts) / self.cell
        ).astype(np.int64)
        return (cells * multipliers).sum(axis=2) + salts

    def _functions(self, dim: int) -> tuple[np.ndarray, ...]:
        if dim not in self._drawn:
            rng = np.random.default_rng([self.seed, dim])
            shape = (self.count, self.projections)
            directions = _quantize(rng.normal(size=(*shape, dim)))
            shifts = rng.uniform(0, self.cell, shape)
            multipliers = rng.integers(1 << 63, size=shape)
            salts = rng.integers(1 << 63, size=self.count)
            self._drawn[dim] = directions, shifts, multipliers, salts
        return self._drawn[dim]


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    seed: int = 0,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two ``embedding`` values are linked if their double-precision cosine similarity is at least ``threshold``.
    There are no false positives, and a pair exactly at the threshold is found with probability ``recall``,
    regardless of input size. ``n_links`` counts the other directly linked rows, ``component_id`` is the lowest id
    in the connected component, and ``kept`` flags the vector with that id. ``block_vectors`` controls how the work
    is partitioned and does not affect the result.

    Vectors that are null, empty or all zeros, or that contain a null or non-finite value, are never linked, nor are
    vectors of different dimensions. Repeated rows are treated as exact duplicates, and null ids sort last. All other
    columns are dropped.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must be between 0 and 1.")
    vector = col("embedding")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    members = embeddings.select(
        struct(
            col("vec_id").isNull().alias("no_id"),
            col("vec_id").cast("bigint").alias("vec_id"),
        ).alias("key"),
        when(is_valid, struct(xxhash64(vector), xxhash64(size(vector), vector))).alias(
            "fingerprint"
        ),
        vector,
    )
    items = deduplicate_by_fingerprint(members)
    tables = PStableLSH(items.count(), threshold, recall, seed)

    vectors = items.select("node", "copies", "embedding")
    schema = f"{vectors.schema.toDDL()}, buckets array<bigint>"
    hashed = materialize_lookup(
        vectors.mapInArrow(partial(_hash_batches, tables=tables), schema)
    )
    node_buckets = hashed.select("node", explode("buckets").alias("bucket"))
    hot_buckets = materialize_lookup(
        node_buckets.groupBy("bucket").count().where(col("count") > block_vectors)
    )
    hot_bucket_nodes = materialize_lookup(
        salted_join(node_buckets, hot_buckets, ["bucket"])
    )

    anchors = hot_bucket_nodes.groupBy("node").agg(
        F.max(struct("count", "bucket"))["bucket"].alias("anchor")
    )
    anchored = materialize_lookup(
        vectors.join(anchors, "node").withColumn("room", lit(1 / block_vectors))
    )
    cores = find_dense_cores(
        anchored,
        _compute_median_direction,
        partial(_is_near_centroid, threshold=threshold),
    )

    grouped_vectors = _assign_comparison_groups(
        hashed, hot_bucket_nodes, cores.drop("copies"), block_vectors
    )
    links = compare_in_tiles(
        grouped_vectors,
        partial(_find_similar_pairs, tables=tables, threshold=threshold),
    )
    clusters = assign_clusters(
        members, items, links.unionByName(compute_core_links(cores))
    )
    is_kept = col("key") == col("leader")
    return clusters.select(
        "key.vec_id",
        "n_links",
        col("leader.vec_id").alias("component_id"),
        is_kept.alias("kept"),
    )


def _assign_comparison_groups(
    hashed: DataFrame, hot_bucket_nodes: DataFrame, cores: DataFrame, block_vectors: int
) -> DataFrame:
    """Return one row per vector and ``table``, with its ``group`` and the ``partners`` to compare it against.

    An oversized bucket has one group per core and one for the remaining vectors. Any other bucket is a single group.
    """
    entries = hashed.join(cores, "node", "left").select(
        "*", posexplode("buckets").alias("table", "bucket")
    )
    entries = entries.drop("buckets")
    core = col("core")
    group_sizes = (
        hot_bucket_nodes.join(cores, "node", "left").groupBy("bucket", "core").count()
    )
    group_struct = build_block_group("bucket", core, ceil(col("count") / block_vectors))
    bucket_groups = materialize_lookup(
        group_sizes.groupBy("bucket").agg(collect_list(group_struct).alias("groups"))
    )

    default_group = build_block_group("bucket", lit(None), lit(1))
    matched_group = F.filter(
        "groups",
        lambda group: group["id"] == build_block_group("bucket", core, lit(1))["id"],
    )[0]
    group_cols = {
        "group": coalesce(matched_group, default_group),
        "partners": coalesce("groups", array(default_group)),
    }
    return (
        salted_join(entries, bucket_groups, ["bucket"], "left")
        .withColumns(group_cols)
        .drop("bucket", "groups")
    )


def _compute_median_direction(sample: pa.RecordBatch) -> bytes:
    vectors = _to_scaled_matrix(sample)
    return np.median(vectors / _l2_norms(vectors)[:, None], axis=0).tobytes()


def _is_near_centroid(batch: pa.RecordBatch, threshold: float) -> np.ndarray:
    """Return whether each vector's angle to its ``centre`` is less than half the maximum angle for a link."""
    is_near = np.zeros(batch.num_rows, bool)
    anchors = batch["anchor"].to_numpy()
    min_cosine = math.cos(math.acos(threshold) / 2) + ROUNDING_TOLERANCE
    for anchor in np.unique(anchors):
        anchor_rows = batch.filter(anchors == anchor)
        vectors = _to_scaled_matrix(anchor_rows)
        centroid = np.frombuffer(anchor_rows["centre"][0].as_py())
        is_near[anchors == anchor] = vectors @ centroid > min_cosine * _l2_norms(
            vectors
        ) * np.linalg.norm(centroid)
    return is_near


def _hash_batches(
    batches: Iterator[pa.RecordBatch], tables: PStableLSH
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_VECTORS):
            block = batch.slice(start, BLOCK_VECTORS)
            dims = block["embedding"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                rows = block.filter(dims == dim)
                buckets = tables.buckets(_to_scaled_matrix(rows), tables.count).ravel()
                yield rows.append_column(
                    "buckets",
                    to_list_array(np.arange(rows.num_rows + 1) * tables.count, buckets),
                )


def _find_similar_pairs(
    tile: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
    wanted: np.ndarray,
    tables: PStableLSH,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    vectors = _to_scaled_matrix(tile)
    norms = _l2_norms(vectors)
    cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    rows, columns = np.nonzero(wanted & (cosines >= threshold))
    left_idx, right_idx = left[rows], right[columns]
    if len(left_idx):
        for earlier_buckets in tables.buckets(vectors, tile["table"][0].as_py()).T:
            is_new_pair = earlier_buckets[left_idx] != earlier_buckets[right_idx]
            left_idx = left_idx[is_new_pair]
            right_idx = right_idx[is_new_pair]
    return left_idx, right_idx


def _to_scaled_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Stack equal-length vectors as float64, scaling each by a power of two to avoid overflow when squaring."""
    vectors = (
        batch["embedding"]
        .flatten()
        .cast(pa.float64())
        .to_numpy()
        .reshape(batch.num_rows, -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.round(values / QUANTIZATION_STEP) * QUANTIZATION_STEP


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points collide in one projection, where ``ratio`` is cell width / distance."""
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
    )
