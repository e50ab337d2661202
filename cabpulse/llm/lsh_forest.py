"""Word shingling, MinHash paths and LSH forest search (Bawa, Condie and Ganesan, 2005).

In each tree, a text's path is eight one-byte MinHash digits packed into a big-endian integer. Sorted paths are
therefore the leaves of a prefix trie from left to right, and the texts under any trie node form a contiguous
range. ``jaccard_join`` distributes the tries across the cluster.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cabpulse.llm.texts import split_words

TREE_DEPTH = 8
DIGIT_BITS = 8
CHUNK_SHINGLES = 512

# Fibonacci hashing constant: 2^64 divided by the golden ratio, an odd multiplier that mixes low bits into high ones.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(
    texts: pa.StringArray, words_per_shingle: int
) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A non-empty text shorter than a shingle yields one."""
    words, offsets = split_words(pc.utf8_lower(texts))
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.cast(pa.binary()).to_pylist()),
        np.uint64,
    )

    # Zero-pad each text to complete the shingle of a short text and to keep shingles from spanning two texts.
    padding = words_per_shingle - 1
    padded = np.insert(
        hashes[encoded.indices.to_numpy()], np.repeat(offsets[1:], padding), 0
    )
    shingles = np.zeros(len(padded) - padding, np.uint64)
    for position in range(words_per_shingle):
        shingles = _mix_hash(shingles + padded[position : position + len(shingles)])
    return [
        _sorted_distinct(
            shingles[start + padding * row :][
                : max(stop - start - padding, min(stop - start, 1))
            ]
        )
        for row, (start, stop) in enumerate(pairwise(offsets))
    ]


class LSHForest:
    """The hash functions of all trees, and the prefix length to search in each to reach a target recall.

    Two texts with similarity ``s`` share a ``d``-digit prefix with probability at least ``s ** d``. Starting
    from full paths, prefixes are shortened one digit at a time, round-robin across trees, until a pair exactly at
    the threshold matches in some tree with probability ``recall``. More similar pairs match with higher probability.
    """

    def __init__(self, trees: int, threshold: float, recall: float, seed: int) -> None:
        if not (trees > 0 and 0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "A forest needs a tree, and a threshold and a recall between 0 and 1."
            )
        self.multipliers = (
            np.random.default_rng(seed).integers(
                1 << 32, size=(trees * TREE_DEPTH, 1), dtype=np.uint32
            )
            | 1
        )
        self.depths = [TREE_DEPTH] * trees
        self.steps = list(enumerate(self.depths))
        while math.prod(1 - threshold**depth for depth in self.depths) > 1 - recall:
            tree = len(self.steps) % trees
            self.depths[tree] -= 1
            if not self.depths[tree]:
                raise ValueError(
                    f"{trees} trees cannot reach a recall of {recall} at similarity {threshold}."
                )
            self.steps.append((tree, self.depths[tree]))

    def paths(self, shingles: np.ndarray) -> np.ndarray:
        """Compute a text's MinHash path in each tree from its shingle hashes."""
        values = (shingles >> np.uint64(32)).astype(np.uint32) | 1
        min_hashes = np.full(len(self.multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), CHUNK_SHINGLES):
            np.minimum(
                min_hashes,
                (self.multipliers * values[start : start + CHUNK_SHINGLES]).min(axis=1),
                out=min_hashes,
            )
        return (
            (min_hashes * HASH_MULTIPLIER >> np.uint64(64 - DIGIT_BITS))
            .astype(np.uint8)
            .view(">i8")
            .astype(np.int64)
        )

    def match(
        self,
        query_paths: np.ndarray,
        indexed_paths: np.ndarray,
        candidate_mask: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the candidate pairs whose query and indexed paths share a long enough prefix in some tree.

        Each query searches bottom-up from its leaves. It stops early once all its candidates are matched, which
        takes only a few steps for near-duplicates, and otherwise at the depth that achieves the target recall.
        """
        tries = np.sort(indexed_paths.T, axis=1)
        leaf_positions = (
            indexed_paths.T.argsort(axis=1).argsort(axis=1).astype(np.int32)
        )
        unmatched = candidate_mask.copy()
        is_active = candidate_mask.any(axis=1)
        for tree, depth in self.steps:
            if not is_active.any():
                break
            suffix_mask = (1 << (TREE_DEPTH - depth) * DIGIT_BITS) - 1
            starts = (
                tries[tree]
                .searchsorted(query_paths[:, tree] & ~suffix_mask)
                .astype(np.int32)
            )
            stops = (
                tries[tree]
                .searchsorted(query_paths[:, tree] | suffix_mask, side="right")
                .astype(np.int32)
            )
            rows = np.flatnonzero(is_active & (starts < stops))
            unmatched[rows] &= (leaf_positions[tree] < starts[rows, None]) | (
                leaf_positions[tree] >= stops[rows, None]
            )
            is_active[rows] = unmatched[rows].any(axis=1)
        return candidate_mask & ~unmatched


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(32)) * HASH_MULTIPLIER


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
