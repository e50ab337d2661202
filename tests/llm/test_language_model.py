"""Test the attention network against reference loops and finite differences, and scores against unigram counts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from cabpulse.llm import attention
from cabpulse.llm.attention import (
    ModelConfig,
    ForwardPass,
    build_context_windows,
    initialize_weights,
    quick_exp,
)
from cabpulse.llm.language_model import score_documents, train_language_model
from cabpulse.llm.queries import language_model_scores
from cabpulse.llm.subword_model import DISCOUNT, SUBWORD_PSEUDO_COUNT
from cabpulse.llm.texts import lengths_to_offsets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_words,
)

ARCHITECTURE = ModelConfig(window=6, stride=4, width=3, classes=5)


def reference_tokenize(text: str | None) -> list[bytes | None]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def compute_expected_baseline(
    text: str | None, counts: Counter, smoothed_total: int
) -> tuple:
    tokens = reference_tokenize(text)
    score = sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(score, rel=1e-9, abs=1e-9),
    )


def compute_local_scores(model, texts: list[str]) -> np.ndarray:
    encoded = model.lexicon.read(pa.array(texts))
    counts = np.append(model.lexicon.counts, 0).take(encoded.entries, mode="clip")
    scores = model.network.score(encoded.spellings, counts)
    return (
        np.diff(np.append(0, scores.words.cumsum())[encoded.word_offsets]) + scores.ends
    ) / math.log(10)


def exact_exp(scaled: np.ndarray) -> np.ndarray:
    return np.exp(scaled / attention.BITS_PER_LOGIT)


@pytest.fixture
def weights():
    rng = np.random.default_rng(1)
    return {
        name: rng.normal(0, 0.6, initial.shape)
        for name, initial in initialize_weights(ARCHITECTURE, 9, np.ones(5), 0).items()
    }


@pytest.fixture(scope="module")
def model(spark, corpus, codec):
    return train_language_model(
        documents(spark, [doc["text"] for doc in corpus[:700]]).repartition(3), codec
    )


def test_context_windows_target_each_token_once_with_correct_context():
    texts = [list(range(10, 10 + length)) for length in (0, 1, 3, 4, 5, 8, 13)]
    windows = build_context_windows(
        np.array(sum(texts, [])),
        lengths_to_offsets([len(text) for text in texts]),
        0,
        ARCHITECTURE,
    )
    for text_index, text in enumerate(texts):
        targets = windows.targets[windows.texts == text_index]
        inputs = windows.inputs[windows.texts == text_index]
        assert targets[targets >= 0].tolist() == [*text, 0]
        padded = [0, 0, 0, *text, 0, 0, 0, 0]
        assert inputs.tolist() == [
            padded[start : start + 6] for start in range(0, len(text) + 1, 4)
        ]


def test_predictions_sum_to_one_and_ignore_future_tokens(weights):
    def predict(tokens):
        forward_pass = ForwardPass(weights, ARCHITECTURE, np.array([tokens]))
        return np.exp(
            [
                forward_pass.log_probabilities(np.full((1, 4), class_id))[0]
                for class_id in range(5)
            ]
        )

    original = predict([1, 2, 3, 4, 5, 6])
    changed = predict([1, 2, 3, 4, 8, 6])
    assert original.sum(axis=0) == pytest.approx(1, rel=1e-5)
    assert np.array_equal(original[:, :2], changed[:, :2])
    assert not np.allclose(original[:, 3], changed[:, 3])


def test_quick_exp_approximates_exp():
    logits = np.linspace(-30, 30, 1001, dtype=np.float32)
    ratios = quick_exp(logits * attention.BITS_PER_LOGIT) / np.exp(logits)
    assert 0.999 < ratios.min() and ratios.max() < 1.062


def test_gradients_match_finite_differences(weights, monkeypatch):
    monkeypatch.setattr(attention, "quick_exp", exact_exp)
    rng = np.random.default_rng(2)
    inputs = rng.integers(9, size=(3, 6))
    classes = rng.integers(5, size=(3, 4))
    loss_mask = rng.random((3, 4)) < 0.8

    def compute_loss(name, delta):
        forward_pass = ForwardPass(
            weights | {name: weights[name] + delta}, ARCHITECTURE, inputs
        )
        return -forward_pass.log_probabilities(classes)[loss_mask].mean()

    gradients = ForwardPass(weights, ARCHITECTURE, inputs).gradients(classes, loss_mask)
    gradients["embedding"] = np.array(
        [gradients["embedding"][inputs == token].sum(axis=0) for token in range(9)]
    )
    for name, values in weights.items():
        delta = 1e-6 * rng.normal(size=values.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-4
        )


def predict_class_probabilities(network, subword_ids: list[int]) -> list[np.ndarray]:
    """Return the predicted class distribution before each subword of a text and after the last one."""
    weights = network.weights
    config = network.shape
    predictions = []
    padded = [len(network.classes) - 1] * (config.overlap + 1) + subword_ids
    for position in range(len(subword_ids) + 1):
        context = weights["embedding"][
            padded[position - position % config.stride : position + config.overlap + 1]
        ][::-1]
        exp_scores = np.exp(
            context @ (context[0] @ weights["query"])
            + weights["distance_bias"][: len(context)]
        )
        logits = (
            weights["output"]
            @ np.append(context[0], exp_scores @ context / exp_scores.sum())
            + weights["output_bias"]
        )
        predictions.append(np.exp(logits.astype(np.float64)) / np.exp(logits).sum())
    return predictions


def test_batched_scores_match_per_token_loop(model, monkeypatch):
    monkeypatch.setattr(attention, "quick_exp", exact_exp)
    texts = ["", "The", "the " * 12, " of the ".join(generate_random_words(1, 30))]
    network = model.network
    counts = dict(model.word_counts.collect())
    classes = network.classes
    in_class_probs = np.exp(network.log_shares)
    assert np.bincount(classes, in_class_probs) == pytest.approx(1)

    encoded_texts = model.lexicon.read(pa.array(texts)).spellings.to_pylist()
    for text, encoded_words, actual in zip(
        texts, encoded_texts, compute_local_scores(model, texts)
    ):
        predictions = predict_class_probabilities(network, sum(encoded_words, []))
        boundary_probs, position, expected = (
            [row[: network.opening_classes].sum() for row in predictions],
            0,
            0.0,
        )
        for word, ids in zip(text.lower().split(), encoded_words):
            first_class_prob = predictions[position][classes[ids[0]]]
            subword_prob = (
                math.prod(
                    row[classes[i]] * in_class_probs[i]
                    for row, i in zip(predictions[position:], ids)
                )
                / first_class_prob
            )
            n_tokens, n_distinct = (
                subword_counts[classes == classes[ids[0]]].sum()
                for subword_counts in network.counts
            )
            backoff_mass = (
                (1 + DISCOUNT * n_distinct)
                * subword_prob
                * boundary_probs[position + len(ids)]
            )
            smoothed_prob = (max(counts.get(word, 0) - DISCOUNT, 0) + backoff_mass) / (
                1 + n_tokens
            )
            expected, position = expected + math.log10(
                first_class_prob / boundary_probs[position] * smoothed_prob
            ), position + len(ids)
        assert actual == pytest.approx(
            expected + math.log10(predictions[-1][0] / boundary_probs[-1]), rel=1e-4
        )


def test_first_word_probabilities_sum_to_at_most_one(model):
    encoded = model.lexicon.read(
        pa.array(
            sorted(
                {*model.lexicon.words.to_pylist(), *generate_random_words(1, 20_000)}
                - {""}
            )
        )
    )
    counts = np.append(model.lexicon.counts, 0).take(encoded.entries, mode="clip")
    assert 0.8 < np.exp(model.network.score(encoded.spellings, counts).words).sum() < 1


def test_regrouping_separates_end_word_start_and_continuation_tokens(model, codec):
    network = model.network.regrouped()
    is_word_start = [token.startswith(b" ") for token in codec.token_bytes.to_pylist()]
    assert (network.classes[:-1] < network.opening_classes).tolist() == is_word_start
    assert np.flatnonzero(network.classes == 0).tolist() == [codec.size]


def test_model_beats_unigram_baseline_on_in_vocabulary_held_out_text(
    spark, model, corpus
):
    vocabulary = set(model.lexicon.words.to_pylist())
    texts = [
        " ".join(word for word in doc["text"].lower().split() if word in vocabulary)
        for doc in corpus[800:]
    ]
    rows = score_documents(documents(spark, texts), model).collect()
    assert sum(row.score - row.base_score for row in rows) > 0.1 * sum(
        row.n_tokens for row in rows
    )


def test_scores_are_independent_of_lexicon_size(spark, model, corpus):
    docs_df = documents(spark, [doc["text"] for doc in corpus[650:750]])
    lexicon = model.lexicon
    truncated = replace(
        lexicon,
        words=lexicon.words[:50],
        counts=lexicon.counts[:50],
        subwords=lexicon.subwords[:50],
    )
    expected, actual = (
        collect_by_id(score_documents(docs_df, replace(model, lexicon=variant)))
        for variant in (lexicon, truncated)
    )
    assert [actual[i].score for i in expected] == pytest.approx(
        [row.score for row in expected.values()], rel=1e-9
    )


def test_training_improves_scores_on_held_out_but_not_scrambled_text(
    spark, model, corpus
):
    texts = [doc["text"] for doc in corpus[800:] if len(doc["text"]) > 300]
    scrambled = ["".join(random.Random(1).sample(text, len(text))) for text in texts]
    rows_by_id = collect_by_id(
        score_documents(documents(spark, texts + scrambled), model)
    )
    assert (
        np.mean(
            [
                rows_by_id[i].perplexity < rows_by_id[len(texts) + i].perplexity
                for i in range(len(texts))
            ]
        )
        > 0.95
    )

    def compute_total_score(**weight_overrides):
        network = replace(
            model.network, weights=model.network.weights | weight_overrides
        )
        return compute_local_scores(replace(model, network=network), texts).sum()

    output = model.network.weights["output"]
    without_attention = output * (
        np.arange(output.shape[1]) < model.network.shape.width
    )
    assert compute_total_score() == pytest.approx(
        sum(rows_by_id[i].score for i in range(len(texts))), rel=1e-5
    )
    assert compute_total_score() > compute_total_score(output=without_attention)
    assert compute_total_score() > 0.95 * compute_total_score(output=0 * output)

    smoothed_counts = model.network.counts.in_texts + SUBWORD_PSEUDO_COUNT
    subwords = model.lexicon.read(pa.array(texts)).spellings.values.values.to_numpy()
    assert (
        compute_total_score()
        > 0.9 * np.log10(smoothed_counts / smoothed_counts.sum())[subwords].sum()
    )


def test_baseline_matches_reference_on_sample_corpus(spark, corpus_dir, corpus):
    held_out = {
        doc["doc_id"]: zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2
        for doc in corpus
    }
    counts = Counter(
        token
        for doc in corpus
        if not held_out[doc["doc_id"]]
        for token in reference_tokenize(doc["text"])
    )
    total = counts.total()
    rows_by_id = collect_by_id(language_model_scores(spark, corpus_dir))
    assert len(rows_by_id) == len(corpus)
    for doc in corpus:
        row = rows_by_id[doc["doc_id"]]
        assert (row.held_out, row.train_tokens) == (held_out[doc["doc_id"]], total)
        assert (row.n_tokens, row.n_known, row.base_score) == compute_expected_baseline(
            doc["text"], counts, total + len(counts) + 1
        )
        assert -math.inf < row.score < 0


@pytest.mark.parametrize(
    ("training_rows", "frequent_words"),
    [(0, 100), (1, 100), (11, 0), (11, 5), (11, 1_000)],
)
def test_scores_edge_case_rows_with_any_lexicon_size(
    spark, codec, small_pieces, training_rows, frequent_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        "A a a\tb É é",
        "twice b",
        "twice b",
        "w" * 500,
        "a new é",
        " ".join(generate_random_words(1, 5_000)),
    ]
    counts = Counter(
        token for text in texts[:training_rows] for token in reference_tokenize(text)
    )
    trained_model = train_language_model(
        documents(spark, texts[:training_rows]), codec, frequent_words=frequent_words
    )
    assert len(trained_model.lexicon.words) <= frequent_words

    docs_df = documents(
        spark, [*texts, texts[8], texts[8]], [*range(len(texts)), 8, None]
    )
    rows = score_documents(docs_df, trained_model).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = texts[8 if row.doc_id is None else row.doc_id]
        assert (row.n_tokens, row.n_known, row.base_score) == compute_expected_baseline(
            text, counts, counts.total() + len(counts) + 1
        )
        assert -math.inf < row.score < 0


def test_empty_input_returns_no_scores(spark, model):
    assert score_documents(documents(spark, []), model).collect() == []
