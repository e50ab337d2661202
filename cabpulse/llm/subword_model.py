"""From the attention network's predictions to the probabilities of subwords and of words.

The probability of a subword is that of its class, from the network, times its share of that class (Goodman,
2001). Class 0 ends a text, the next classes open a word and the last ones continue it, so the network also
tells how likely a word is to stop. Classes start as alphabetical ranges, and during training they are regrouped
by what the network has learned. ``language_model`` trains and applies all this across a cluster.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabpulse.llm.attention import (
    ModelConfig,
    ForwardPass,
    Weights,
    ContextWindows,
    build_context_windows,
    initialize_weights,
)
from cabpulse.llm.bpe import BytePairCodec
from cabpulse.llm.texts import lengths_to_offsets

BATCH_WINDOWS = 256
SUBWORD_PSEUDO_COUNT = 0.1

# Whole texts of about this many words together are scored at a time, so that their arrays stay in the cache.
PIECE_WORDS = 30_000

# Every word of the training texts gives up this much of its count to the words that the network spells.
DISCOUNT = 0.75

# The share of the classes that open a word.
WORD_START_CLASS_FRACTION = 2 / 3

# Regrouping has settled when a step moves less than this share of the subwords in the training texts.
KMEANS_TOLERANCE = 1e-3


class SubwordCounts(NamedTuple):
    """How often each subword occurs in the training texts, and in their distinct words. The last id ends a text."""

    in_texts: np.ndarray
    in_words: np.ndarray


class LogProbabilities(NamedTuple):
    """Natural log probabilities of the ``words`` and ``ends`` of some texts.

    ``guesses`` is the logarithm of what the network adds to each word's discounted count.
    """

    words: np.ndarray
    ends: np.ndarray
    guesses: np.ndarray
    n_subwords: np.ndarray


@dataclass(frozen=True)
class SubwordModel:
    """The network and the class of each subword. The first ``opening_classes`` follow a finished word."""

    shape: ModelConfig
    weights: Weights
    counts: SubwordCounts
    classes: np.ndarray
    opening_classes: int

    @cached_property
    def log_shares(self) -> np.ndarray:
        """Each subword's log share of its class. New words resemble rare ones, so each distinct word counts once."""
        uses = self.counts.in_words + SUBWORD_PSEUDO_COUNT
        return np.log(uses / np.bincount(self.classes, uses)[self.classes]).astype(
            np.float32
        )

    @cached_property
    def class_counts(self) -> SubwordCounts:
        """The summed counts of each class."""
        return SubwordCounts(*(np.bincount(self.classes, uses) for uses in self.counts))

    def windows(self, spellings: pa.ListArray) -> ContextWindows:
        """The overlapping windows in which each subword, and each text's end, is a target exactly once."""
        words = spellings.flatten()
        offsets = _list_offsets(words)[_list_offsets(spellings)]
        return build_context_windows(
            words.flatten().to_numpy(), offsets, len(self.classes) - 1, self.shape
        )

    def score(self, spellings: pa.ListArray, counts: np.ndarray) -> LogProbabilities:
        """Score texts that are lists of words, each a list of subwords, given every word's count in training."""
        offsets = _list_offsets(spellings)
        cuts = pairwise(
            [
                0,
                *np.flatnonzero(np.diff(offsets[:-1] // PIECE_WORDS)) + 1,
                len(spellings),
            ]
        )
        pieces = [
            self._score_piece(
                spellings[first:end], counts[offsets[first] : offsets[end]]
            )
            for first, end in cuts
        ]
        return LogProbabilities(*map(np.concatenate, zip(*pieces)))

    def regrouped(self) -> SubwordModel:
        """The model with subwords in one class if attending to them has a similar effect on the predictions."""
        uses = self.counts.in_texts + SUBWORD_PSEUDO_COUNT
        output = self.weights["output"]
        shares = np.bincount(self.classes, uses) / uses.sum()
        attended = output[:, self.shape.width :]
        effects = np.sqrt(shares)[:, None] * (attended - shares @ attended)
        points = self.weights["embedding"] @ np.linalg.qr(effects, mode="r").T

        classes = self.classes.copy()
        continues = self.classes >= self.opening_classes
        for kind in (continues, ~continues & (self.classes > 0)):
            classes[kind] = self.classes[kind].min() + _k_means(
                points[kind], uses[kind], self.classes[kind]
            )
        classes = _renumber_groups(classes)
        weights = self.weights | {
            "output": _weighted_group_means(output[self.classes], uses, classes).astype(
                np.float32
            ),
            "output_bias": np.log(np.bincount(classes, uses) / uses.sum()).astype(
                np.float32
            ),
        }
        return replace(
            self,
            weights=weights,
            classes=classes,
            opening_classes=int(classes[continues].min()),
        )

    def _score_piece(
        self, spellings: pa.ListArray, counts: np.ndarray
    ) -> LogProbabilities:
        windows = self.windows(spellings)
        logs, stops = self._predict(windows)

        # A text's targets lie side by side from its first window on. ``firsts`` and ``ends`` are places among them.
        word_offsets = _list_offsets(spellings)
        offsets = _list_offsets(spellings.flatten())
        lengths = np.diff(offsets[word_offsets])
        starts = (
            lengths_to_offsets(lengths // self.shape.stride + 1)[:-1]
            * self.shape.stride
        )
        shifts = np.repeat(starts - offsets[word_offsets[:-1]], np.diff(word_offsets))
        firsts = offsets[:-1] + shifts
        follows = offsets[1:] + shifts
        ends = starts + lengths

        openers = windows.targets.ravel()[firsts].astype(np.int64)
        classes = self.classes[openers]
        running = logs.astype(np.float64).cumsum()
        first_shares = self.log_shares[openers]
        opened = logs[firsts] - first_shares - stops[firsts]
        spelled = first_shares + running[follows - 1] - running[firsts] + stops[follows]

        tokens, distinct = self.class_counts
        guesses = (spelled + np.log1p(DISCOUNT * distinct)[classes]).astype(np.float32)
        blended = guesses.astype(np.float64)
        np.log(counts - DISCOUNT + np.exp(blended), out=blended, where=counts > 0)
        return LogProbabilities(
            opened + blended - np.log1p(tokens)[classes],
            logs[ends] - stops[ends],
            guesses,
            lengths + 1,
        )

    def _predict(self, windows: ContextWindows) -> tuple[np.ndarray, np.ndarray]:
        """For every target its log probability, and the log probability that a word stops before it."""
        logs, stops = np.empty((2, *windows.targets.shape), np.float32)
        for start in range(0, len(logs), BATCH_WINDOWS):
            batch = slice(start, start + BATCH_WINDOWS)
            targets = windows.targets[batch].astype(np.int64)
            network = ForwardPass(self.weights, self.shape, windows.inputs[batch])
            logs[batch] = (
                network.log_probabilities(self.classes[targets])
                + self.log_shares[targets]
            )
            stops[batch] = network.log_probabilities_below(self.opening_classes)
        return logs.ravel(), stops.ravel()


def initialize_subword_model(
    counts: SubwordCounts, codec: BytePairCodec, shape: ModelConfig, seed: int
) -> SubwordModel:
    """Cut the sorted subwords into classes of about equal frequency, and start the network at those frequencies."""
    uses = counts.in_texts + SUBWORD_PSEUDO_COUNT
    order = pc.sort_indices(codec.token_bytes).to_numpy()
    opens = pc.starts_with(codec.token_bytes, " ").to_numpy(zero_copy_only=False)[order]
    openers, others = order[opens], order[~opens]
    classes = np.zeros(len(uses), np.int64)
    classes[openers] = 1 + _assign_balanced_ranges(
        uses[openers], int((shape.classes - 1) * WORD_START_CLASS_FRACTION)
    )
    opening_classes = int(classes.max()) + 1
    classes[others] = opening_classes + _assign_balanced_ranges(
        uses[others], shape.classes - opening_classes
    )
    weights = initialize_weights(
        shape, len(uses), np.bincount(classes, uses) / uses.sum(), seed
    )
    return SubwordModel(shape, weights, counts, classes, opening_classes)


def _assign_balanced_ranges(sizes: np.ndarray, ranges: int) -> np.ndarray:
    """Number at most so many consecutive ranges of about the same total size."""
    middles = (np.cumsum(sizes) - sizes / 2) / sizes.sum()
    return _renumber_groups(np.floor(middles * ranges))


def _k_means(points: np.ndarray, sizes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Move weighted points to the group with the nearest mean until they settle. A group may become empty."""
    while True:
        previous = _renumber_groups(groups)
        means = _weighted_group_means(points, sizes, previous)
        groups = ((means * means).sum(axis=1) - points @ (2 * means.T)).argmin(axis=1)
        if sizes[groups != previous].sum() < KMEANS_TOLERANCE * sizes.sum():
            return groups


def _weighted_group_means(
    rows: np.ndarray, sizes: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    sums = np.column_stack([np.bincount(groups, sizes * column) for column in rows.T])
    return sums / np.bincount(groups, sizes)[:, None]


def _renumber_groups(groups: np.ndarray) -> np.ndarray:
    return np.unique(groups, return_inverse=True)[1]


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Where each list starts among the flattened values, also in a slice of an array."""
    offsets = lists.offsets.to_numpy()
    return offsets - np.int64(offsets[0])
