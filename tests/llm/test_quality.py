"""Test quality scores against held-out labels, and the shrinkage of per-site priors."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from cabpulse.llm.quality import classify_quality, parse_host_and_path
from cabpulse.llm.queries import document_quality
from cabpulse.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import frame


def classify(spark, docs, labels):
    docs = with_conflicting_columns(
        frame(spark, "doc_id bigint, url string, text string", docs)
    )
    labels = with_conflicting_columns(
        frame(spark, "doc_id bigint, quality int", labels)
    )
    return classify_quality(docs, labels, *parse_host_and_path(col("url")))


@pytest.mark.parametrize("max_training_rows", [150, 100_000])
def test_held_out_accuracy(spark, corpus_dir, max_training_rows):
    docs_df, labels_df = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    train_labels_df = labels_df.where("doc_id % 2 = 0").drop("toxic")
    predictions = collect_by_id(
        classify_quality(
            docs_df,
            train_labels_df,
            col("source"),
            col("lang"),
            max_training_rows=max_training_rows,
        )
    )
    held_out_labels = labels_df.where("doc_id % 2 = 1").collect()
    for quality, min_recall in ((1, 0.98), (0, 0.85)):
        is_correct = [
            predictions[label.doc_id].keep == quality
            for label in held_out_labels
            if label.quality == quality
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_drops_toxic_and_keeps_clean_held_out_documents(spark, data_root):
    docs_df, labels_df = (
        read_corpus_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    predictions = collect_by_id(
        classify_quality(
            docs_df, labels_df.where("doc_id % 2 = 0"), col("source"), col("lang")
        )
    )
    held_out_labels = labels_df.where("doc_id % 2 = 1 and quality = 1").collect()
    for toxic, min_recall in ((0, 0.99), (1, 0.9)):
        is_correct = [
            predictions[label.doc_id].keep != toxic
            for label in held_out_labels
            if label.toxic == toxic
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_toxic_terms_are_learned_from_distinct_texts_not_duplicates(
    spark, small_pieces
):
    """The toxic term is made up. The last texts are unlabeled; one shares half the words of a heavily duplicated text."""
    clean_texts = (" ".join(generate_random_words(i, 40)) for i in range(60))
    toxic_texts = [" ".join(generate_random_words(i, 40)) for i in range(60, 80)]
    labeled = [
        *((text, 0) for text in clean_texts),
        *((f"{text} Snerp!", 1) for text in toxic_texts + toxic_texts[:1] * 30),
    ]
    texts = [
        *(text for text, _ in labeled),
        "what a snerp",
        toxic_texts[0][:120],
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, [*texts, None], [*range(len(texts)), None])
    labels = [
        *((i, 1, toxic) for i, (_, toxic) in enumerate(labeled)),
        (0, 1, None),
        (None, None, 1),
    ]
    labels = with_conflicting_columns(
        frame(spark, "doc_id bigint, quality int, toxic int", labels)
    )
    predictions = collect_by_id(classify_quality(docs_df, labels, lit(None), lit(None)))
    assert {i for i, row in predictions.items() if row.toxicity > 0.5} == set(
        range(60, len(labeled) + 1)
    )
    assert predictions[0].keep and not predictions[len(labeled)].keep


def test_query_scores_every_document(spark, corpus_dir, corpus):
    predictions = collect_by_id(document_quality(spark, corpus_dir))
    assert len(predictions) == len(corpus) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )


def test_site_priors_rank_identical_texts_and_shrink_for_sparse_sites(
    spark, small_pieces
):
    """The hosts are fictitious. Each site has one unlabeled document plus the listed (good, bad) document counts."""
    sites = {
        "good.test/a": (40, 2),
        "good.test/b": (38, 4),
        "good.test/new": (0, 0),
        "bad.test/a": (2, 40),
        "bad.test/b": (4, 38),
        "mixed.test/articles": (36, 4),
        "mixed.test/tags": (4, 36),
        "sparse.test/a": (0, 1),
        "unknown.test/a": (0, 0),
    }
    labeled = [
        (site, label)
        for site, (n_good, n_bad) in sites.items()
        for label in [1] * n_good + [0] * n_bad
    ]
    doc_sites = [*sites, *(site for site, _ in labeled)]
    docs = [
        (doc_id, f"https://www.{site}/{doc_id}.html", "The same text.")
        for doc_id, site in enumerate(doc_sites)
    ]
    predictions = collect_by_id(
        classify(
            spark,
            docs,
            [(len(sites) + i, label) for i, (_, label) in enumerate(labeled)],
        )
    )
    site_scores = {site: predictions[doc_id].score for doc_id, site in enumerate(sites)}

    assert predictions[0][1:3] == ("good.test", "a")
    assert site_scores["unknown.test/a"] == pytest.approx(0.5, abs=0.01)
    assert (
        site_scores["bad.test/a"]
        < 0.1
        < site_scores["sparse.test/a"]
        < site_scores["unknown.test/a"]
    )
    assert (
        site_scores["mixed.test/tags"] < 0.2
        and min(site_scores["mixed.test/articles"], site_scores["good.test/new"]) > 0.8
    )
    assert [predictions[doc_id].keep for doc_id in (0, 3, 5, 6)] == [
        True,
        False,
        True,
        False,
    ]
    first_good = predictions[len(sites)]
    first_bad = predictions[len(sites) + 40]
    assert first_good.path_prior < first_bad.path_prior


@pytest.mark.parametrize(
    "labels",
    [[(0, 1), (1, 0), (1, 1), (2, None), (None, 0), (99, 0)], [(3, 1)], [(3, 0)], []],
)
def test_handles_edge_case_rows_and_labels(spark, labels):
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_random_words(1, 100_000))]
    docs = [
        (i, [None, "not a url", "http://a.test"][i % 3], text)
        for i, text in enumerate(texts)
    ]
    rows = classify(spark, [*docs, docs[3], (None, None, None)], labels).collect()
    assert len(rows) == len(docs) + 2
    assert all(0 <= value <= 1 for row in rows for value in row[3:8])
    assert labels or {row[3:] for row in rows} == {(0.5, 0.5, 0.5, 0.5, 0.0, True)}


def test_empty_input_returns_no_rows(spark):
    assert classify(spark, [], [(1, 1)]).collect() == []
