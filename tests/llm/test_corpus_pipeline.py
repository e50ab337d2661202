"""Test that every pipeline stage takes effect and clean documents are retained. Injected cases are synthetic."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.support import (
    collect_by_id,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_data_folder(spark, data_dir, doc_rows, benchmark_texts) -> str:
    with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, doc_rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    frame(
        spark, "item_id bigint, text string", enumerate(benchmark_texts)
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_rows(spark, tmp_path, tokenizer):
    first, second, third, benchmark_text, long_text = (
        " ".join(generate_random_words(*args))
        for args in enumerate((99, 99, 99, 20, 30_000))
    )
    texts = [
        first,
        f"{second} jo@example.com",
        long_text,
        first,
        f"{first} more",
        f"{third} {benchmark_text}",
        "漢字",
        "123",
        "",
        None,
    ]
    rows = [
        (doc_id, text, "en" if doc_id < 2 else None, None, None)
        for doc_id, text in enumerate(texts)
    ]
    data_dir = write_data_folder(spark, tmp_path, [*rows, rows[0]], [benchmark_text])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids_per_stage = [[0, 0, 1, 2, 3, 4, 5], [0, 1, 2, 5], [0, 1, 2], [0, 1, 2]]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_per_stage
    ):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_schema, docs = docs.schema, spark.read.parquet(f"{data_dir}/{name}")
        assert docs.schema == input_schema
        assert sorted(row.doc_id for row in docs.collect()) == expected_ids
    assert all(row.n_chars == len(row.text) for row in docs.collect())

    encoded = collect_by_id(corpus_pipeline.STAGES[-1][1](spark, docs, data_dir))
    assert [tokenizer.decode(encoded[doc_id].token_ids) for doc_id in range(3)] == [
        first,
        f"{second} [EMAIL]",
        long_text,
    ]


def test_retains_most_of_sample_corpus(spark, corpus_dir, corpus, tokenizer):
    texts = [
        tokenizer.decode(row.token_ids)
        for row in collect_by_id(corpus_pipeline.run(spark, corpus_dir)).values()
    ]
    assert 0.8 * len(corpus) < len(set(texts)) == len(texts) < len(corpus)
    assert not any(
        "@mail" in text and text[text.index("@mail") - 1].isdigit() for text in texts
    )


def test_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], []))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "token_ids", "n_tokens"],
        0,
    )
