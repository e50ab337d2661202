"""Text scoring with a causal self-attention language model trained on the corpus itself.

Texts are ASCII-lowercased and split into words on ASCII whitespace, and each word is encoded as subwords. The
attention network predicts the class of every subword (``subword_model``). A network small enough for CPUs
cannot memorize a vocabulary, so after it predicts the class of a word's first subword, its probability for the
rest of the word is interpolated with the word's training count using absolute discounting (Ney, Essen and
Kneser, 1994). The probabilities of all possible texts still sum to at most one.

Training runs for one epoch, split into a few phases. In each phase, all partitions start from the same
weights and train on their local texts, and Spark averages the results. This requires no shuffle of the texts.

The word counts, which also provide a unigram baseline score, grow with the corpus and so remain a DataFrame:
tasks receive a bounded list of frequent words, and only rare words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    exp,
    explode,
    inline,
    length,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from cabpulse.llm.attention import ModelConfig, AdaGradTrainer, Weights, ContextWindows
from cabpulse.llm.bpe import BytePairCodec
from cabpulse.llm.subword_model import (
    BATCH_WINDOWS,
    DISCOUNT,
    SubwordCounts,
    SubwordModel,
    initialize_subword_model,
)
from cabpulse.llm.texts import (
    to_list_array,
    split_words,
    iter_text_blocks,
    select_id_and_text,
)
from cabpulse.operators.skew import find_hot_keys, salted_join
from cabpulse.session import materialize_lookup

# End-of-text token. It cannot collide with a real word, since words are never empty.
END = ""

MAX_FREQUENT_WORDS = 500_000
MAX_FREQUENT_WORD_BYTES = 32
BLOCK_BYTES = 8 << 20
LEARNING_RATE = 0.3

# Relative share of the texts in each phase. Early phases are short so that replicas are averaged before they diverge.
TRAINING_PHASE_WEIGHTS = (1, 3, 12)

PARTIAL_SCORES_SCHEMA = """
    doc_id bigint, n_tokens bigint, n_subwords bigint, n_rare bigint, score double, log_counts double,
    rare_words array<string>, rare_guesses array<float>
"""


@dataclass(frozen=True)
class Lexicon:
    """The frequent training words with their counts and subword IDs, plus the codec that encodes all other words."""

    codec: BytePairCodec
    words: pa.StringArray
    counts: np.ndarray
    subwords: pa.ListArray

    def read(self, texts: pa.StringArray) -> TokenizedTexts:
        """Tokenize ``texts`` into words and subwords."""
        words, word_offsets = split_words(pc.ascii_lower(texts))
        word_ids = pc.index_in(words, self.words).fill_null(-1).to_numpy().copy()
        rare_indices = np.flatnonzero(word_ids < 0)
        rare_words = words.take(rare_indices)
        word_ids[rare_indices] = len(self.words) + np.arange(len(rare_indices))
        subword_ids = pa.concat_arrays(
            [self.subwords, _encode_words(rare_words, self.codec)]
        ).take(word_ids)
        # Arrow's memory pool would otherwise retain the hash table's memory, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        return TokenizedTexts(
            entries=word_ids,
            word_offsets=word_offsets,
            rare=rare_indices,
            rare_words=to_list_array(
                rare_indices.searchsorted(word_offsets), rare_words
            ),
            spellings=to_list_array(word_offsets, subword_ids),
        )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. ``entries`` holds each word's lexicon index, or one past its range if ``rare``."""

    entries: np.ndarray
    word_offsets: np.ndarray
    rare: np.ndarray
    rare_words: pa.ListArray
    spellings: pa.ListArray


@dataclass(frozen=True)
class LanguageModel:
    """The trained subword model, together with ``word_counts`` and the total and distinct token counts."""

    lexicon: Lexicon
    network: SubwordModel
    word_counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int


def train_language_model(
    docs_df: DataFrame,
    codec: BytePairCodec,
    config: ModelConfig = ModelConfig(),
    frequent_words: int = MAX_FREQUENT_WORDS,
    seed: int = 0,
) -> LanguageModel:
    """Train on the full text of every row. Null texts are treated as empty, and duplicate rows are all counted.

    Empty input yields an untrained but usable model. ``frequent_words`` caps the word list sent to tasks and does
    not affect results. The network's weights depend on how ``docs_df`` is partitioned; the counts do not.
    """
    texts_df = select_id_and_text(docs_df)
    partial_counts_df = texts_df.select("text").mapInArrow(
        _count_words, "word string, n bigint"
    )
    word_counts_df = materialize_lookup(
        partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
    )

    # Counts are bucketed by bit length, so there are at most 63 buckets.
    is_end = col("word") == END
    histogram_df = word_counts_df.groupBy(length(F.bin("n")).alias("digits")).agg(
        count("*").alias("words"),
        F.sum("n").alias("tokens"),
        F.sum(when(is_end, col("n"))).alias("ends"),
    )
    buckets = sorted(histogram_df.collect(), reverse=True)
    cumulative_words = accumulate(bucket.words for bucket in buckets)
    min_count = next(
        (
            1 << bucket.digits
            for bucket, n_words in zip(buckets, cumulative_words)
            if n_words > frequent_words
        ),
        1,
    )
    frequent_df = word_counts_df.where(
        (col("n") >= min_count) & (octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
    )
    frequent_table = frequent_df.toArrow().sort_by([("n", "descending")])
    words = frequent_table["word"].combine_chunks()
    lexicon = Lexicon(
        codec, words, frequent_table["n"].to_numpy(), _encode_words(words, codec)
    )

    n_documents = sum(bucket.ends or 0 for bucket in buckets)
    network = initialize_subword_model(
        _count_subwords(word_counts_df.where(~is_end), codec, n_documents),
        codec,
        config,
        seed,
    )
    hash_bucket = pmod(xxhash64("doc_id", lit(seed)), lit(sum(TRAINING_PHASE_WEIGHTS)))
    for start, stop in pairwise(accumulate(TRAINING_PHASE_WEIGHTS, initial=0)):
        if start:
            network = network.regrouped()
        network = _train_phase(
            texts_df.where(hash_bucket.between(start, stop - 1)).select("text"),
            lexicon,
            network,
            seed,
        )
    n_tokens = sum(bucket.tokens for bucket in buckets)
    n_distinct_tokens = sum(bucket.words for bucket in buckets)
    return LanguageModel(
        lexicon, network, word_counts_df, n_documents, n_tokens, n_distinct_tokens
    )


def score_documents(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the following metrics for the full text of every row; other columns are dropped.

    - ``score``: the attention model's log10 probability, over ``n_subwords`` subwords including the end token.
    - ``perplexity``: that model's per-subword perplexity, which is comparable across text lengths.
    - ``base_score``: the log10 probability under a unigram model with add-one smoothing, over ``n_tokens``
      words including the end token, of which ``n_known`` occur in the training data.

    A null or empty text contains only the end token. Rows with duplicate or null IDs are scored like any other.
    """
    scorer = partial(_score_batches, lexicon=model.lexicon, network=model.network)
    scored_df = select_id_and_text(docs_df).mapInArrow(scorer, PARTIAL_SCORES_SCHEMA)
    scored_df = materialize_lookup(
        scored_df.withColumn("row", monotonically_increasing_id())
    )

    # Rare words have so far been scored as unseen. Join in the counts of those that occur in the training data.
    rare_occurrences = inline(arrays_zip("rare_words", "rare_guesses")).alias(
        "word", "guess"
    )
    hot_words = find_hot_keys(
        scored_df.select(explode("rare_words").alias("word")), ["word"]
    )
    rare_df = salted_join(
        scored_df.select("row", rare_occurrences), model.word_counts, hot_words
    )
    adjustments_df = rare_df.groupBy("row").agg(
        count("*").alias("rare_known"),
        F.sum(log10(rare_df.n + 1)).alias("rare_logs"),
        F.sum(log(rare_df.n - DISCOUNT + exp("guess")) - rare_df.guess).alias(
            "rare_gain"
        ),
    )
    joined_df = scored_df.join(adjustments_df, "row", "left").fillna(
        0, ["rare_known", "rare_logs", "rare_gain"]
    )

    score = col("score") + col("rare_gain") / math.log(10)
    n_unknown = col("n_rare") - col("rare_known") + int(model.documents == 0)
    log_counts = col("log_counts") + col("rare_logs") + math.log10(model.documents + 1)
    return joined_df.select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - n_unknown).alias("n_known"),
        (
            log_counts
            - col("n_tokens") * math.log10(model.tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
        score.alias("score"),
        "n_subwords",
        F.pow(10.0, -score / col("n_subwords")).alias("perplexity"),
    )


def _encode_words(words: pa.StringArray, codec: BytePairCodec) -> pa.ListArray:
    """Encode each word as subword IDs. A leading space marks the word boundary, which keeps encodings unambiguous."""
    return codec.encode_words(pc.binary_join_element_wise("", words, " "))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, 2 * BLOCK_BYTES):
        words, counts = (
            split_words(pc.ascii_lower(block["text"]))[0].value_counts().flatten()
        )
        yield pa.record_batch({"word": words, "n": counts})
        yield pa.record_batch({"word": [END], "n": [block.num_rows]})


def _count_subwords(
    word_counts_df: DataFrame, codec: BytePairCodec, n_documents: int
) -> SubwordCounts:
    """Count subwords by encoding each distinct word once. The end token is counted once per document."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus_counts, vocab_counts = np.zeros((2, codec.size))
        for batch in batches:
            subword_ids = _encode_words(batch["word"], codec)
            frequencies = np.repeat(
                batch["n"].to_numpy(), subword_ids.value_lengths().to_numpy()
            )
            corpus_counts += np.bincount(
                subword_ids.values.to_numpy(), frequencies, codec.size
            )
            vocab_counts += np.bincount(
                subword_ids.values.to_numpy(), minlength=codec.size
            )
        seen_ids = np.flatnonzero(vocab_counts)
        yield pa.record_batch(
            {
                "id": seen_ids,
                "in_texts": corpus_counts[seen_ids],
                "in_words": vocab_counts[seen_ids],
            }
        )

    partial_counts_df = word_counts_df.mapInArrow(
        count_partition, "id bigint, in_texts double, in_words double"
    )
    ids, *totals = (
        column.to_numpy()
        for column in partial_counts_df.groupBy("id")
        .sum("in_texts", "in_words")
        .toArrow()
    )
    return SubwordCounts(
        *(
            np.append(np.bincount(ids, total, codec.size), n_documents)
            for total in totals
        )
    )


def _train_phase(
    texts_df: DataFrame, lexicon: Lexicon, network: SubwordModel, seed: int
) -> SubwordModel:
    """Train per partition, then average each weight over the partitions that updated it, weighted by window count."""
    train_fn = partial(_train_partition, lexicon=lexicon, network=network, seed=seed)
    updates_df = texts_df.mapInArrow(
        train_fn, "cell bigint, value double, windows bigint"
    )
    means = (
        updates_df.groupBy("cell")
        .agg(F.sum(col("value") * col("windows")) / F.sum("windows"))
        .toArrow()
    )

    flat_weights = _flatten_weights(network.weights)
    flat_weights[means[0].to_numpy()] = means[1].to_numpy()
    segments = np.split(
        flat_weights,
        np.cumsum([values.size for values in network.weights.values()])[:-1],
    )
    weights = {
        name: segment.reshape(old.shape)
        for (name, old), segment in zip(network.weights.items(), segments)
    }
    return replace(network, weights=weights)


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    lexicon: Lexicon,
    network: SubwordModel,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    trainer = AdaGradTrainer(network.weights, network.shape, LEARNING_RATE)
    rng = np.random.default_rng(seed)
    n_windows = 0
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        n_windows += _train_block(
            trainer,
            network.windows(lexicon.read(block["text"]).spellings),
            network.classes,
            rng,
        )

    flat_weights = _flatten_weights(trainer.weights)
    changed_indices = np.flatnonzero(flat_weights != _flatten_weights(network.weights))
    values = flat_weights[changed_indices].astype(np.float64)
    yield pa.record_batch(
        {
            "cell": changed_indices,
            "value": values,
            "windows": np.full(len(changed_indices), n_windows),
        }
    )


def _train_block(
    trainer: AdaGradTrainer,
    windows: ContextWindows,
    classes: np.ndarray,
    rng: np.random.Generator,
) -> int:
    """Train on each context window once, in random order, and return the number of windows."""
    order = rng.permutation(len(windows.texts))
    for batch in np.array_split(order, math.ceil(len(order) / BATCH_WINDOWS)):
        targets = windows.targets.take(batch, axis=0)
        trainer.step(
            windows.inputs.take(batch, axis=0),
            classes.take(targets, mode="wrap"),
            targets >= 0,
        )
    return len(order)


def _score_batches(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon, network: SubwordModel
) -> Iterator[pa.RecordBatch]:
    return (
        _score_block(block, lexicon, network)
        for block in iter_text_blocks(batches, BLOCK_BYTES)
    )


def _score_block(
    block: pa.RecordBatch, lexicon: Lexicon, network: SubwordModel
) -> pa.RecordBatch:
    tokenized = lexicon.read(block["text"])
    doc_lengths = np.diff(tokenized.word_offsets)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), doc_lengths)
    counts = np.append(lexicon.counts, 0).take(tokenized.entries, mode="clip")
    scores = network.score(tokenized.spellings, counts)
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_tokens": doc_lengths + 1,
            "n_subwords": scores.n_subwords,
            "n_rare": tokenized.rare_words.value_lengths().cast(pa.int64()),
            "score": (
                np.bincount(doc_indices, scores.words, len(doc_lengths)) + scores.ends
            )
            / math.log(10),
            "log_counts": np.bincount(
                doc_indices, np.log10(counts + 1), len(doc_lengths)
            ).astype(np.float64),
            "rare_words": tokenized.rare_words,
            "rare_guesses": to_list_array(
                tokenized.rare_words.offsets.to_numpy(), scores.guesses[tokenized.rare]
            ),
        }
    )


def _flatten_weights(weights: Weights) -> np.ndarray:
    return np.concatenate([values.ravel() for values in weights.values()])
