"""Test rank-order n-gram profiles against a reference implementation and on held-out documents."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
import regex

from cabpulse.llm import language_id
from cabpulse.llm.language_id import (
    identify_languages,
    filter_identified_documents,
    train_language_profiles,
)
from cabpulse.llm.queries import document_languages
from tests.llm.support import collect_by_id, documents
from tests.support import frame, get_physical_plan

LABELLED_SCHEMA = "lang string, text string"


def build_ngram_profile(text: str, size: int) -> dict[str, int]:
    words = [f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]
        )
    }


@pytest.mark.parametrize("stretch", [97, language_id.STRETCH_CHARACTERS])
def test_distances_match_reference(spark, corpus, monkeypatch, stretch):
    monkeypatch.setattr(language_id, "STRETCH_CHARACTERS", stretch)
    size = 150
    train_docs = corpus[:60]
    texts = [doc["text"] for doc in corpus[60:120]]
    reference_profiles = {
        lang: build_ngram_profile(
            " ".join(doc["text"] for doc in train_docs if doc["lang"] == lang), size
        )
        for lang in {doc["lang"] for doc in train_docs}
    }
    trained_profiles = train_language_profiles(
        frame(
            spark, LABELLED_SCHEMA, [(doc["lang"], doc["text"]) for doc in train_docs]
        ),
        size,
    )
    actual = collect_by_id(
        identify_languages(documents(spark, texts), trained_profiles)
    )
    for doc_id, text in enumerate(texts):
        doc_profile = build_ngram_profile(text, size)
        distance, lang = min(
            (
                sum(
                    abs(ranks[ngram] - rank) if ngram in ranks else size
                    for ngram, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in reference_profiles.items()
        )
        assert actual[doc_id][1:] == (
            lang,
            pytest.approx(1 - distance / size / len(doc_profile)),
        )


def test_held_out_accuracy(spark, corpus_dir, corpus):
    result_df = document_languages(spark, corpus_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    actual = collect_by_id(result_df)
    held_out = [
        doc for doc in corpus if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
    ]
    assert {doc_id for doc_id, row in actual.items() if row.held_out} == {
        doc["doc_id"] for doc in held_out
    }
    assert sum(
        actual[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    ) >= 0.98 * len(held_out)
    assert len(actual) == len(corpus) and all(
        0 <= row.score <= 1 for row in actual.values()
    )


def test_edge_case_texts_ties_and_filtering(spark):
    rows = [
        ("b", "the cat sat"),
        ("a", "the cat sat"),
        ("c", "123"),
        ("d", None),
        (None, "漢字 漢字"),
    ]
    profiles = train_language_profiles(frame(spark, LABELLED_SCHEMA, rows))
    assert profiles.languages == ("a", "b")

    docs = documents(
        spark,
        [None, "", "12 !? ́", "漢字", "THE CAT", "the cat " * 100_000],
        [0, 1, 2, 3, 4, None],
    )
    actual = collect_by_id(identify_languages(docs, profiles))
    assert [actual[doc_id][1:] for doc_id in range(4)] == [("und", 0.0)] * 3 + [
        ("a", 0.0)
    ]
    assert actual[4].lang_pred == "a" and actual[4].score == actual[None].score > 0.9

    filtered_df = filter_identified_documents(docs.union(docs), profiles)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {4: 2, None: 2}


def test_empty_training_set_yields_undetermined_language(spark):
    profiles = train_language_profiles(frame(spark, LABELLED_SCHEMA, []))
    assert identify_languages(documents(spark, ["words"]), profiles).collect() == [
        (0, "und", 0.0)
    ]
    assert identify_languages(documents(spark, []), profiles).collect() == []


def test_rejects_too_many_language_labels(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_language_profiles(
            frame(spark, LABELLED_SCHEMA, [(lang, "some text") for lang in "abc"]),
            size=5,
        )
