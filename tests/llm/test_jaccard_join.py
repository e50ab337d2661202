"""Test that the LSH Forest join matches a brute-force pairwise comparison regardless of partitioning."""

from __future__ import annotations

import math
import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from cabpulse.llm import jaccard_join as module
from cabpulse.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    jaccard_join,
)
from cabpulse.llm.lsh_forest import TREE_DEPTH, DIGIT_BITS, LSHForest
from cabpulse.llm.queries import near_duplicate_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    compute_expected_clusters,
    documents,
    generate_random_words,
)


def cluster_by_brute_force(
    texts: dict[int, str], threshold: float = 0.8
) -> dict[int, tuple[int, int]]:
    words = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    shingle_sets = {
        i: {hash(tuple(w[start : start + 5])) for start in range(max(len(w) - 4, 1))}
        for i, w in words.items()
    }
    neighbours = {doc_id: set() for doc_id in texts}
    for (left_id, left_set), (right_id, right_set) in combinations(
        sorted(shingle_sets.items(), key=lambda item: len(item[1])), 2
    ):
        if len(left_set) / len(right_set) >= threshold:
            intersection_size = len(left_set & right_set)
            if (
                intersection_size / (len(left_set) + len(right_set) - intersection_size)
                >= threshold
            ):
                neighbours[left_id].add(right_id)
                neighbours[right_id].add(left_id)
    return compute_expected_clusters(neighbours)


def classes(result_df) -> dict[int, tuple[int, int]]:
    rows = collect_by_id(result_df)
    assert all(row.kept == (row.class_id == doc_id) for doc_id, row in rows.items())
    return {doc_id: (row.class_id, row.n_links) for doc_id, row in rows.items()}


@pytest.fixture(scope="module")
def crowded() -> list[str]:
    """Return borderline near-duplicates, a transitive chain, exact duplicates and varying-length texts sharing a passage."""
    rng = random.Random(1)
    base = generate_random_words(1, 120)
    chain = generate_random_words(2, 400)
    passage = generate_random_words(3, 60)
    texts = [
        [rng.choice(["x", "y"]) if rng.random() < 0.015 else word for word in base]
        for _ in range(120)
    ]
    texts += [chain[start : start + 100] for start in range(0, 300, 8)]
    texts += [base] * 60 + [
        passage + generate_random_words(10 + suffix_length, suffix_length)
        for suffix_length in range(40)
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_sample_corpus_matches_brute_force(spark, corpus_dir, corpus):
    expected = cluster_by_brute_force({doc["doc_id"]: doc["text"] for doc in corpus})
    assert classes(near_duplicate_documents(spark, corpus_dir)) == expected


@pytest.mark.parametrize(
    "settings",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(block_items=16),
        JaccardJoinConfig(threshold=0.6, block_shingles=500),
    ],
)
def test_dense_clusters_match_brute_force_across_block_sizes(
    spark, crowded, small_pieces, settings
):
    expected = cluster_by_brute_force(dict(enumerate(crowded)), settings.threshold)
    assert classes(jaccard_join(documents(spark, crowded), settings)) == expected


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark):
    words = generate_random_words(1, 150)
    call_count = spark.sparkContext.accumulator(0)
    texts = [
        " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]])
        for n in range(5_000)
    ]
    with patch.object(
        module, "_similar_pairs", lambda *_, **__: call_count.add(1) or ([], [])
    ):
        actual = classes(jaccard_join(documents(spark, texts + texts[:10])))
    assert set(actual.values()) == {(0, 5_009)} and call_count.value == 0


def test_threshold_boundary_and_short_and_long_texts(spark):
    words = generate_random_words(1, 14)
    long_doc = generate_random_words(2, 60_000)
    texts = [
        words,
        words[:12],
        words[:11],
        ["Two", "words"],
        ["two\n", "WORDS"],
        ["two"],
        long_doc,
        long_doc[:50_000],
    ]
    texts = [
        " ".join(text)
        for text in [*texts, long_doc[:30_000] + generate_random_words(3, 30_000)]
    ]
    actual = classes(jaccard_join(documents(spark, [*texts, None, None, "", " "])))
    assert actual == cluster_by_brute_force(dict(enumerate(texts))) | {
        doc_id: (doc_id, 0) for doc_id in range(9, 13)
    }
    assert [actual[doc_id] for doc_id in (0, 4, 7, 8)] == [
        (0, 1),
        (3, 1),
        (6, 1),
        (8, 0),
    ]


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    words = generate_random_words(1, 100)
    edge_case_ids = range(10, 10 + len(EDGE_CASE_TEXTS))
    text = " ".join(words)
    near_duplicate = " ".join(words[1:])
    expected_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, text, "another text under this id", "no id"],
        [*edge_case_ids, 1, 2, None],
    )
    deduplicated_df = drop_near_duplicates(
        expected_df.union(
            documents(
                spark, [text, text, near_duplicate, near_duplicate], [1, 2, 3, None]
            )
        )
    )
    assert deduplicated_df.columns == expected_df.columns
    assert sorted(deduplicated_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_empty_table(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


@pytest.mark.parametrize("recall", [0.7, 0.9, 0.99])
def test_prefixes_are_shortened_only_until_target_recall_is_reached(recall):
    forest = LSHForest(trees=6, threshold=0.8, recall=recall, seed=0)
    rng = np.random.default_rng(1)
    previous_depths = list(dict(forest.steps[:-1]).values())
    assert (
        min(forest.depths) == TREE_DEPTH
        or 1 - math.prod(1 - 0.8**depth for depth in previous_depths) < recall
    )

    shingle_sets = rng.integers(1 << 64, size=(1_500, 100), dtype=np.uint64)
    left_paths, right_paths = (
        np.array([forest.paths(row) for row in subsets])
        for subsets in (shingle_sets[:, :90], shingle_sets[:, 10:])
    )
    matched = forest.match(
        left_paths, right_paths, np.ones((len(shingle_sets), len(shingle_sets)), bool)
    )
    assert recall - 0.03 < matched.diagonal().mean() < recall + 0.06

    shifts = (TREE_DEPTH - np.array(forest.depths)) * DIGIT_BITS
    assert np.array_equal(
        matched, (left_paths[:, None] >> shifts == right_paths >> shifts).any(axis=2)
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(trees=2, threshold=0.5, recall=0.99, seed=0)
