"""Document quality scoring with hierarchical empirical Bayes.

A logistic classifier scores each text from its character and word statistics. That evidence updates a prior
derived from related documents: the rate of good documents under the same path, shrunk towards the host rate,
which is in turn shrunk towards the corpus rate. The shrinkage at each level is estimated from the variance
between its groups, so sites with few documents have little influence and sites with many have more.

A well-formed text can still be toxic. When toxicity labels are available, the same hierarchy also scores
toxicity, using the features from ``marker_words``.

Only labelled texts are shuffled. Sites are pre-aggregated before each shuffle, and hot keys are salted.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
    xxhash64,
)

from cabpulse.llm.marker_words import add_marker_features
from cabpulse.llm.texts import (
    get_string_buffers,
    document_key,
    to_list_array,
    split_words,
    iter_text_blocks,
    sanitized_text,
)
from cabpulse.operators.skew import salted_join
from cabpulse.session import materialize_lookup

MAX_TRAINING_ROWS = 200_000
L2_PENALTY = 1.0
CONVERGENCE_TOLERANCE = 1e-9
SHORT_WORD_BYTES = 3

# Prior strength, in pseudo-documents, is clamped between 1 and this value. The maximum applies when groups do not differ.
MAX_PRIOR_STRENGTH = 1e6

# ASCII character classes whose ratios are used as text features. All other bytes form one additional class.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)


@dataclass(frozen=True)
class TextClassifier:
    """A logistic regression model over text features, with the base log odds of a positive label in training."""

    weights: tuple[float, ...] = ()
    intercept: float = 0.0
    base_log_odds: float = 0.0

    def log_odds(self, features: Column) -> Column:
        """Return the log odds of a positive label given ``features``."""
        return sum(
            (weight * features[index] for index, weight in enumerate(self.weights)),
            lit(self.intercept),
        )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's host without ``www.`` and its first path directory. Both are null for a malformed URL."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return regexp_replace(lower(host), r"^www\.", ""), regexp_extract(
        path, r"^/([^/]*)/", 1
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_toxicity: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``host``, ``path``, five probabilities and a ``keep`` flag for each row.

    - ``text_score``: probability that the document is good, based on its text alone.
    - ``host_prior`` and ``path_prior``: priors from the other documents of its host and path, using their labels
      where available and their text scores otherwise. A document is excluded from its own prior.
    - ``score``: the path prior updated with the text evidence.
    - ``toxicity``: probability of being toxic, computed like ``score``. It is 0 if no document is labelled toxic.
    - ``keep``: whether ``score`` is at least ``threshold`` and ``toxicity`` is at most ``max_toxicity``.

    ``labels`` has ``doc_id``, ``quality`` and optionally ``toxic``, both 0 or 1. Null labels are ignored and
    duplicates are averaged. Each classifier is fitted on at most ``max_training_rows`` labelled rows, sampled by
    hash; priors use all documents. Without labels, the probability of being good is 0.5. Null text is treated as
    empty, a null host or path forms its own group, and duplicate rows each count. Other columns are dropped.
    """
    site_cols = [
        column.cast("string").alias(name)
        for name, column in (("host", host), ("path", path))
    ]
    texts_df = docs.select(document_key().alias("key"), *site_cols, sanitized_text())
    schema = f"key {texts_df.schema['key'].dataType.simpleString()}, host string, path string, features array<double>"
    features_df = texts_df.mapInArrow(_featurize_batches, schema).withColumn(
        "doc_id", col("key.doc_id")
    )
    avg_labels_df = labels.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("quality"),
        avg(
            (col("toxic") if "toxic" in labels.columns else lit(None)).cast("double")
        ).alias("toxic"),
    )
    joined_df = materialize_lookup(
        features_df.join(
            materialize_lookup(avg_labels_df), "doc_id", "left"
        ).withColumn("site", struct("host", "path"))
    )

    quality_df = _add_label_scores(
        joined_df.withColumnRenamed("quality", "label"), max_training_rows
    )
    probabilities = struct("text_score", "host_prior", "path_prior", "score").alias(
        "rating"
    )
    quality_df = quality_df.select(
        "key", "doc_id", "site", probabilities, col("toxic").alias("label")
    )
    if joined_df.where(col("toxic") > 0).isEmpty():
        toxicity_df = quality_df.withColumn("score", lit(0.0))
    else:
        toxicity_df = _add_label_scores(
            materialize_lookup(
                add_marker_features(materialize_lookup(quality_df), texts_df)
            ),
            max_training_rows,
        )
    keep = (col("rating.score") >= threshold) & (col("score") <= max_toxicity)
    return toxicity_df.select(
        "doc_id",
        "site.*",
        "rating.*",
        col("score").alias("toxicity"),
        keep.alias("keep"),
    )


def _add_label_scores(df: DataFrame, max_training_rows: int) -> DataFrame:
    """Add the probability that ``label`` is 1 given ``features``, given ``site``, and given both (``score``)."""
    classifier = _fit_classifier(df.where(col("label").isNotNull()), max_training_rows)
    scored_df = df.withColumn("log_odds", classifier.log_odds(col("features"))).drop(
        "features"
    )
    scored_df = scored_df.withColumn("text_score", _sigmoid(col("log_odds")))
    with_priors_df = _add_site_priors(
        scored_df.withColumn("belief", coalesce("label", "text_score"))
    )
    log_likelihood_ratio = col("log_odds") - classifier.base_log_odds
    prior = col("path_prior")
    return with_priors_df.withColumn(
        "score", _sigmoid(log_likelihood_ratio + log(prior / (1 - prior)))
    )


def _add_site_priors(scored_df: DataFrame) -> DataFrame:
    """Add beta-binomial posterior means for each row's host (excluding its path) and path (excluding the row)."""
    paths_df = materialize_lookup(
        scored_df.groupBy("site").agg(
            count("*").alias("n"), F.sum("belief").alias("total")
        )
    )
    paths_df = paths_df.withColumn("host", struct("site.host"))
    hosts_df = materialize_lookup(
        paths_df.groupBy("host").agg(
            F.sum("n").alias("host_n"), F.sum("total").alias("host_total")
        )
    )
    n, positives = hosts_df.agg(F.sum("host_n"), F.sum("host_total")).first()
    global_rate = lit(((positives or 0) + 1) / ((n or 0) + 2))

    host_strength = _estimate_prior_strength(
        hosts_df, col("host_n"), col("host_total"), global_rate
    )
    sibling_counts = col("host_n") - col("n"), col("host_total") - col("total")
    paths_df = salted_join(paths_df, hosts_df, ["host"]).withColumn(
        "host_prior", _posterior_mean(*sibling_counts, global_rate, host_strength)
    )
    paths_df = materialize_lookup(paths_df.select("site", "n", "total", "host_prior"))

    path_strength = _estimate_prior_strength(
        paths_df, col("n"), col("total"), col("host_prior")
    )
    path_prior = _posterior_mean(
        col("n") - 1, col("total") - col("belief"), col("host_prior"), path_strength
    )
    return salted_join(scored_df, paths_df, ["site"]).withColumn(
        "path_prior", path_prior
    )


def _estimate_prior_strength(
    groups_df: DataFrame, n: Column, positives: Column, mean: Column
) -> float:
    """Estimate the strength of the prior ``mean``, in pseudo-documents, by the method of moments.

    The variance of a beta-binomial count is ``n * mean * (1 - mean) * (1 + (n - 1) / (strength + 1))``.
    """
    bernoulli_variance = mean * (1 - mean)
    excess_variance, scale = groups_df.agg(
        F.sum(F.pow(positives - n * mean, 2) / n - bernoulli_variance),
        F.sum((n - 1) * bernoulli_variance),
    ).first()
    if not scale or excess_variance <= 0:
        return MAX_PRIOR_STRENGTH
    return min(max(scale / excess_variance - 1, 1.0), MAX_PRIOR_STRENGTH)


def _posterior_mean(
    n: Column, positives: Column, mean: Column, strength: float
) -> Column:
    """Return the posterior mean, clamped away from 0 and 1 so that its log odds are finite."""
    return least(
        greatest(
            (positives + strength * mean) / (n + strength), lit(CONVERGENCE_TOLERANCE)
        ),
        lit(1 - CONVERGENCE_TOLERANCE),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _fit_classifier(labelled_df: DataFrame, max_rows: int) -> TextClassifier:
    row_count = labelled_df.count()
    hash_bucket = pmod(xxhash64("doc_id", "features"), lit(max(row_count, 1)))
    sample = (
        labelled_df.where(hash_bucket < max_rows)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_rows)
        .select("features", "label")
    )
    sample = sample.toArrow()
    if not sample.num_rows:
        return TextClassifier()

    labels = sample["label"].to_numpy()
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(len(labels), -1)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    base_log_odds = math.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    coefficients = _fit_logistic_regression(
        np.column_stack([(features - mean) / std, np.ones(len(labels))]),
        labels,
        base_log_odds,
    )
    weights = coefficients[:-1] / std
    return TextClassifier(
        tuple(weights.tolist()),
        float(base_log_odds + coefficients[-1] - weights @ mean),
        base_log_odds,
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, offset: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression by Newton's method with step halving, until the loss converges."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights + offset
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + L2_PENALTY * weights @ weights / 2

    weights, improvement = np.zeros(features.shape[1]), math.inf
    while improvement > CONVERGENCE_TOLERANCE * len(labels):
        predicted = (1 + np.tanh((features @ weights + offset) / 2)) / 2
        hessian = features.T * (
            predicted * (1 - predicted)
        ) @ features + L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (predicted - labels) + L2_PENALTY * weights
        )
        previous_loss = loss(weights)
        while (improvement := previous_loss - loss(weights - step)) < 0:
            step /= 2
        weights = weights - step
    return weights


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        features = np.column_stack(
            [
                _compute_character_ratios(block["text"]),
                _compute_word_features(block["text"]),
            ]
        )
        feature_lists = to_list_array(
            np.arange(len(features) + 1) * features.shape[1], features.ravel()
        )
        yield block.drop_columns("text").append_column("features", feature_lists)


def _compute_character_ratios(texts: pa.StringArray) -> np.ndarray:
    n_classes = len(CHARACTER_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = get_string_buffers(texts)
    bin_indices = (
        np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets))
        + byte_to_class[data]
    )
    return (
        np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
            -1, n_classes
        )
        / np.diff(offsets).clip(1)[:, None]
    )


def _compute_word_features(texts: pa.StringArray) -> np.ndarray:
    """Compute word count, word length and repetition features for each text."""
    words, offsets = split_words(pc.utf8_lower(texts))
    word_counts = np.diff(offsets)
    text_indices = np.repeat(np.arange(len(texts)), word_counts)
    word_lengths = pc.binary_length(words).to_numpy()
    text_word_keys = text_indices << 32 | words.dictionary_encode().indices.to_numpy()
    distinct_keys, frequencies = np.unique(text_word_keys, return_counts=True)
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, distinct_keys >> 32, frequencies)

    def average_per_word(
        row_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, values, len(texts)) / word_counts.clip(1)

    return np.column_stack(
        [
            np.log1p(word_counts),
            1 / np.sqrt(1 + word_counts),
            np.log1p(average_per_word(text_indices, word_lengths)),
            average_per_word(text_indices, word_lengths <= SHORT_WORD_BYTES),
            average_per_word(distinct_keys >> 32),
            average_per_word(
                text_indices[1:], text_word_keys[1:] == text_word_keys[:-1]
            ),
            max_frequencies / word_counts.clip(1),
        ]
    )
