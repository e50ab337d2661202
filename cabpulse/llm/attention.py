"""A small causal self-attention network in NumPy: context windows, forward pass, gradients and optimiser.

A single attention head with a learned relative position bias attends over the context. Its output is combined
with the current token's embedding to predict the class of the next token. With only one head, the key matrix
can be absorbed into the query matrix and the value matrix into the output matrix, so neither is stored.
See ``language_model`` for distributed training and inference.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cabpulse.llm.texts import lengths_to_offsets, expand_run_lengths

Weights = dict[str, np.ndarray]

# Multiplying a float32 by e increases its bit pattern, interpreted as an integer, by about this much.
BITS_PER_LOGIT = (1 << 23) / math.log(2)
BITS_OF_ONE = 127 << 23

# Exponentials of logits within this bound neither overflow nor underflow in float32.
LOGIT_BOUND = 30.0

# Learning rate multiplier for the query matrix. Without it, attention saturates on one token and never recovers.
QUERY_PACE = 0.1

STRIP_COLUMNS = 512


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions.

    Each window contains ``window`` tokens and predicts the next token at its last ``stride`` positions. Windows
    start ``stride`` tokens apart, so each token is predicted once, with more than ``window - stride``
    tokens of context. The defaults are small enough to train on a full corpus using CPUs.
    """

    window: int = 16
    stride: int = 12
    width: int = 8
    classes: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "The stride must be between 1 and the length of the window."
            )
        if self.classes < 3:
            raise ValueError(
                "It takes three classes to end a text, open a word and continue one."
            )

    @property
    def overlap(self) -> int:
        """Number of tokens shared by consecutive windows."""
        return self.window - self.stride

    @cached_property
    def distances(self) -> np.ndarray:
        """Relative distance from each query position to each token in its window; ``window`` marks future tokens."""
        relative_positions = np.arange(self.overlap, self.window)[:, None] - np.arange(
            self.window
        )
        return np.where(relative_positions >= 0, relative_positions, self.window)


class ContextWindows(NamedTuple):
    """Context windows for a batch of texts. ``targets`` is padded with -1 past the end of a text."""

    texts: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray


def build_context_windows(
    ids: np.ndarray, offsets: np.ndarray, boundary_id: int, config: ModelConfig
) -> ContextWindows:
    """Split each text into sliding windows, using ``boundary_id`` as both left padding and the final target."""
    lengths = np.diff(offsets)
    window_counts = lengths // config.stride + 1
    left_pad = config.overlap + 1
    padded_offsets = lengths_to_offsets(left_pad + window_counts * config.stride)
    padded_ids = np.full(padded_offsets[-1], boundary_id, np.int32)
    for dest_start, (src_start, src_end) in zip(
        padded_offsets + left_pad, pairwise(offsets)
    ):
        padded_ids[dest_start : dest_start + src_end - src_start] = ids[
            src_start:src_end
        ]

    text_indexes, window_indexes = expand_run_lengths(window_counts)
    spans = sliding_window_view(padded_ids, config.window + 1)[
        padded_offsets[text_indexes] + window_indexes * config.stride
    ]
    is_target = (
        np.arange(config.stride)
        <= (lengths[text_indexes] - window_indexes * config.stride)[:, None]
    )
    return ContextWindows(
        text_indexes, spans[:, :-1].copy(), np.where(is_target, spans[:, left_pad:], -1)
    )


def initialize_weights(
    config: ModelConfig, vocab_size: int, class_priors: np.ndarray, seed: int
) -> Weights:
    """Return random weights whose initial predictions are close to ``class_priors``."""
    rng = np.random.default_rng(seed)
    weights = {
        "embedding": rng.normal(0, 0.3, (vocab_size, config.width)),
        "query": rng.normal(0, 1 / config.width, (config.width, config.width)),
        "distance_bias": -0.25 * np.arange(config.window),
        "output": rng.normal(
            0, 1 / config.width, (len(class_priors), 2 * config.width)
        ),
        "output_bias": np.log(class_priors),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """Forward pass over a batch of windows, caching the activations needed for backpropagation.

    Constant factors and biases are folded into the small weight matrices to avoid extra passes over the batch.
    """

    def __init__(
        self, weights: Weights, config: ModelConfig, inputs: np.ndarray
    ) -> None:
        self.weights = weights
        self.shape = config
        width = config.width
        self.context = weights["embedding"].take(inputs, axis=0)
        self.own = self.context[:, config.overlap :].reshape(-1, width)
        self.queries = (self.own @ (weights["query"] * BITS_PER_LOGIT)).reshape(
            -1, config.stride, width
        )

        # Apply the causal mask after exponentiation: multiply future tokens by zero and the rest by exp(distance bias).
        self.keys = np.ascontiguousarray(self.context.transpose(0, 2, 1))
        self.attention = quick_exp(self.queries @ self.keys)
        self.attention *= np.append(np.exp(weights["distance_bias"]), np.float32(0))[
            config.distances
        ]
        self.scale = 1 / (
            self.attention.reshape(-1, config.window)
            @ np.ones(config.window, np.float32)
        )

        # From here on, positions are columns so that reductions over features and classes vectorise along long rows.
        self.features = np.empty((2 * width + 1, len(self.own)), self.own.dtype)
        self.features[:width], self.features[-1] = self.own.T, 1
        self.attended = self.features[width:-1]
        np.multiply(
            (self.attention @ self.context).reshape(-1, width).T,
            self.scale,
            out=self.attended,
        )
        output_weights = np.column_stack([weights["output"], weights["output_bias"]])
        self.odds = quick_exp(
            _blocked_matmul(output_weights * BITS_PER_LOGIT, self.features)
        )
        self.total_odds = self.odds.sum(axis=0)

    def log_probabilities(self, classes: np.ndarray) -> np.ndarray:
        """Return the natural log probability of the given class at each predicted position."""
        class_odds = self.odds.take(self._cells(classes))
        return np.log(class_odds / self.total_odds).reshape(classes.shape)

    def log_probabilities_below(self, classes: int) -> np.ndarray:
        """Return the natural log of the total probability of class ids below ``classes`` at each predicted position."""
        return np.log(self.odds[:classes].sum(axis=0) / self.total_odds).reshape(
            -1, self.shape.stride
        )

    def gradients(self, classes: np.ndarray, loss_mask: np.ndarray) -> Weights:
        """Compute gradients of the mean loss over the ``loss_mask`` positions. The embedding gradient is per input token.

        This overwrites the cached activations, so it can be called only once.
        """
        weights = self.weights
        config = self.shape
        width = self.shape.width
        # The logit gradient is ``errors * loss_scale``. The scale is applied to the smaller arrays instead.
        errors = self.odds
        loss_scale = loss_mask.ravel() / (
            self.total_odds * int(np.count_nonzero(loss_mask))
        )
        np.subtract.at(errors.ravel(), self._cells(classes), self.total_odds)
        grad_output = errors @ (self.features * loss_scale).T
        grad_features = _blocked_matmul(weights["output"].T.copy(), errors)
        grad_current = grad_features[:width]
        grad_attended = grad_features[width:]
        grad_current *= loss_scale
        grad_attended *= loss_scale * self.scale

        expected_grad = np.einsum("fp,fp->p", grad_attended, self.attended).reshape(
            -1, config.stride, 1
        )
        grad_attended = np.ascontiguousarray(grad_attended.T).reshape(
            self.queries.shape
        )
        grad_scores = grad_attended @ self.keys
        grad_scores -= expected_grad
        grad_scores *= self.attention
        grad_queries = (grad_scores @ self.context).reshape(-1, width)

        grad_context = grad_scores.transpose(0, 2, 1) @ (
            self.queries * (1 / BITS_PER_LOGIT)
        )
        grad_context += self.attention.transpose(0, 2, 1) @ grad_attended
        grad_context[:, config.overlap :] += (
            grad_queries @ weights["query"].T + grad_current.T
        ).reshape(self.queries.shape)
        grad_distance_bias = np.bincount(
            config.distances.ravel(), grad_scores.sum(axis=0).ravel()
        )[: config.window]
        return {
            "embedding": grad_context,
            "query": self.features[:width] @ grad_queries,
            "distance_bias": grad_distance_bias.astype(np.float32),
            "output": grad_output[:, :-1],
            "output_bias": grad_output[:, -1],
        }

    def _cells(self, classes: np.ndarray) -> np.ndarray:
        return classes.ravel() * classes.size + np.arange(classes.size)


class AdaGradTrainer:
    """Train a copy of the weights with AdaGrad. Embedding updates are sparse, with one learning rate per row."""

    def __init__(
        self, weights: Weights, config: ModelConfig, learning_rate: float
    ) -> None:
        self.weights = {name: values.copy() for name, values in weights.items()}
        self.squares = {
            name: np.full_like(values, 1e-4) for name, values in weights.items()
        }
        self.squares["embedding"] = np.full(len(weights["embedding"]), 1e-6, np.float32)
        self.shape = config
        self.learning_rate = learning_rate
        self.slots = np.zeros(len(weights["embedding"]), np.int64)

    def step(
        self, inputs: np.ndarray, classes: np.ndarray, loss_mask: np.ndarray
    ) -> None:
        """Run one optimisation step on a batch of windows."""
        gradients = ForwardPass(self.weights, self.shape, inputs).gradients(
            classes, loss_mask
        )
        token_ids, gradient = self._sum_by_token(
            inputs.ravel(), gradients.pop("embedding")
        )
        accumulator = self.squares["embedding"]
        embedding = self.weights["embedding"]
        width = self.shape.width
        accumulator[token_ids] = squared_sums = accumulator[token_ids] + (
            gradient * gradient
        ) @ np.full(width, 1 / width, np.float32)
        gradient *= (self.learning_rate / np.sqrt(squared_sums))[:, None]
        # Viewing each row as a single element makes the write several times faster.
        row_dtype = np.dtype((np.void, embedding.strides[0]))
        embedding.view(row_dtype).put(
            token_ids, (embedding.take(token_ids, axis=0) - gradient).view(row_dtype)
        )
        for name, gradient in gradients.items():
            self.squares[name] += gradient * gradient
            learning_rate = self.learning_rate * (QUERY_PACE if name == "query" else 1)
            self.weights[name] -= learning_rate * gradient / np.sqrt(self.squares[name])

    def _sum_by_token(
        self, token_ids: np.ndarray, gradient: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unique token ids, deduplicated without sorting, and the summed gradient rows for each."""
        token_ids, positions = token_ids.astype(np.int64), np.arange(len(token_ids))
        self.slots[token_ids] = positions
        unique_ids = token_ids.compress(self.slots[token_ids] == positions)
        self.slots[unique_ids] = positions[: len(unique_ids)]
        # A complex64 view adds two floats per operation. The view also replaces the non-canonical float32 dtype
        # inherited from unpickled weights, which makes ``np.add.at`` 30 times slower.
        packed_gradient = gradient.view(
            np.float32 if self.shape.width % 2 else np.complex64
        )
        sums = np.zeros(
            len(unique_ids) * packed_gradient.shape[-1], packed_gradient.dtype
        )
        flat_indexes = (
            np.arange(len(sums))
            .reshape(len(unique_ids), -1)
            .take(self.slots[token_ids], axis=0)
        )
        np.add.at(sums, flat_indexes.ravel(), packed_gradient.ravel())
        return unique_ids, sums.view(np.float32).reshape(len(unique_ids), -1)


def quick_exp(scaled_logits: np.ndarray) -> np.ndarray:
    """Approximate the exponential by constructing float bit patterns directly (Schraudolph, 1999).

    ``scaled_logits`` must be pre-multiplied by ``BITS_PER_LOGIT`` and may be clipped in place. The approximation
    is linear between powers of two, overestimates by up to 6% and is several times faster than ``np.exp``.
    Both softmaxes normalise by the sum of these same values, so the probabilities still sum to one.
    """
    bound = LOGIT_BOUND * BITS_PER_LOGIT
    if scaled_logits.max() > bound or scaled_logits.min() < -bound:
        scaled_logits.clip(-bound, bound, out=scaled_logits)
    bits = scaled_logits.astype(np.int32)
    bits += BITS_OF_ONE
    return bits.view(np.float32)


def _blocked_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply a small matrix by a wide one, in column blocks small enough for BLAS to skip repacking."""
    result = np.empty((len(left), right.shape[1]), right.dtype)
    for start in range(0, right.shape[1], STRIP_COLUMNS):
        block = slice(start, start + STRIP_COLUMNS)
        np.matmul(left, right[:, block], out=result[:, block])
    return result
