"""Test LSH embedding deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from cabpulse.llm.embedding_dedup import PStableLSH, cluster_embeddings
from cabpulse.llm.queries import near_duplicate_embeddings
from tests.llm.support import (
    collect_by_id,
    compute_expected_clusters,
    with_conflicting_columns,
)
from tests.support import frame


def create_embeddings_df(spark, rows, element_type="float"):
    return with_conflicting_columns(
        frame(spark, f"vec_id bigint, embedding array<{element_type}>", rows)
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)


def cluster_by_brute_force(
    ids: list[int], vectors: np.ndarray
) -> dict[int, tuple[int, int]]:
    is_similar = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    return compute_expected_clusters(
        {
            vec_id: {ids[j] for j in np.flatnonzero(row)} - {vec_id}
            for vec_id, row in zip(ids, is_similar)
        }
    )


def classes(result_df) -> dict[int, tuple[int, int]]:
    rows = collect_by_id(result_df)
    assert all(row.kept == (row.component_id == vec_id) for vec_id, row in rows.items())
    return {vec_id: (row.component_id, row.n_links) for vec_id, row in rows.items()}


@pytest.mark.parametrize("block_vectors", [40, 1_024])
def test_dense_cluster_chain_and_duplicates_match_brute_force_across_block_sizes(
    spark, small_pieces, block_vectors
):
    rng = np.random.default_rng(1)
    random_vectors, (x_axis, y_axis) = rng.normal(size=(500, 24)), np.eye(24)[:2]
    dense_cluster = random_vectors[0] + rng.uniform(0.01, 0.5, (400, 1)) * rng.normal(
        size=(400, 24)
    )
    chain = [
        math.cos(angle) * x_axis + math.sin(angle) * y_axis
        for angle in np.arange(0, 5, 0.4)
    ]
    vectors = np.vstack(
        [
            random_vectors,
            dense_cluster,
            chain,
            [random_vectors[0]] * 80,
            1e20 * random_vectors[:9],
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = cluster_embeddings(
        embeddings_df, recall=1 - 1e-7, block_vectors=block_vectors
    )
    assert classes(result_df) == cluster_by_brute_force(
        list(range(len(vectors))), vectors
    )


@pytest.mark.parametrize("vectors", [100, 100_000, 10_000_000])
def test_recall_at_threshold_is_independent_of_table_size(vectors):
    rng = np.random.default_rng(2)
    left = normalize_vectors(rng.normal(size=(2_000, 64)))
    noise = rng.normal(size=(2_000, 64))
    right = 0.9 * left + math.sqrt(1 - 0.9**2) * normalize_vectors(
        noise - left * (noise * left).sum(axis=1, keepdims=True)
    )
    lsh = PStableLSH(vectors, threshold=0.9, recall=0.99, seed=0)
    left_buckets = lsh.buckets(left, lsh.count)
    right_buckets = lsh.buckets(right, lsh.count)
    assert (left_buckets == right_buckets).any(axis=1).mean() >= 0.98
    assert (left_buckets == right_buckets[::-1]).mean() * vectors < 2_000
    assert np.array_equal(lsh.buckets(left[7:8], 2), left_buckets[7:8, :2])


def test_sample_table_matches_brute_force(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet").to_pydict()
    expected = cluster_by_brute_force(table["vec_id"], np.array(table["embedding"]))
    assert classes(near_duplicate_embeddings(spark, corpus_dir)) == expected


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    rows = [*enumerate(invalid_vectors), (20, [1e300, 1e300]), (21, [1e-300, 1e-300])]
    rows += [(22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0])]
    duplicate_rows = [(30, [5.0]), (30, [5.0]), (None, [2.0])]
    actual = cluster_embeddings(
        create_embeddings_df(spark, rows + duplicate_rows, "double")
    ).collect()
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22, 23]
    ]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (30, 2, 30, True),
        (30, 2, 30, True),
        (None, 2, 30, False),
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert cluster_embeddings(create_embeddings_df(spark, [])).collect() == []
