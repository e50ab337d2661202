"""Test per-section token counts against a reference loop over the tokenizer's offsets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from cabpulse.llm.queries import section_token_counts
from cabpulse.llm.token_counts import (
    SECTIONS_SCHEMA,
    OverlapRule,
    count_field_tokens,
    count_section_tokens,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_words,
)
from tests.support import frame, get_physical_plan


def assert_token_counts_match(row, text, tokenizer, rule=OverlapRule.MAJORITY):
    counts = [0] * len(row.sections)
    n_crossing = 0
    n_unassigned = 0
    offsets = tokenizer.encode(text or "").offsets
    for start, end in offsets:
        overlaps = {
            i: min(end, section.end) - max(start, section.start)
            for i, section in enumerate(row.sections)
        }
        if not (overlapping := [i for i, n_chars in overlaps.items() if n_chars > 0]):
            n_unassigned += 1
            continue
        n_crossing += len(overlapping) > 1
        counts[
            {
                OverlapRule.FIRST: overlapping[0],
                OverlapRule.LAST: overlapping[-1],
                OverlapRule.MAJORITY: max(overlapping, key=overlaps.get),
            }[rule]
        ] += 1
    assert (row.n_tokens, row.n_crossing, row.n_unassigned) == (
        len(offsets),
        n_crossing,
        n_unassigned,
    )
    assert [section.n_tokens for section in row.sections] == counts


@pytest.mark.parametrize("rule", OverlapRule)
def test_random_sections_match_reference_for_each_overlap_rule(
    spark, codec, tokenizer, rule
):
    rng, rows = random.Random(1), []
    for doc_id in range(60):
        text = " ".join(
            rng.choices(
                ["international", "😀", "漢字", "é", "\n\n", "<|endoftext|>", "of"],
                k=12,
            )
        )
        boundaries = sorted(rng.choices(range(len(text) + 1), k=14))
        rows.append(
            (
                doc_id,
                text,
                [
                    ("s", *span)
                    for span in zip(boundaries, boundaries[1:])
                    if rng.random() < 0.8
                ],
            )
        )
    docs_df = frame(spark, f"doc_id bigint, text string, parts {SECTIONS_SCHEMA}", rows)
    rows_by_id = collect_by_id(count_section_tokens(docs_df, codec, col("parts"), rule))
    for doc_id, text, spans in rows:
        assert [section[:3] for section in rows_by_id[doc_id].sections] == spans
        assert_token_counts_match(rows_by_id[doc_id], text, tokenizer, rule)
    assert sum(row.n_crossing for row in rows_by_id.values()) > 50


def test_malformed_sections_are_sorted_clipped_and_made_disjoint(spark, codec):
    spans = [
        ("late", 6, 99),
        ("early", -3, 8),
        ("inside", 2, 4),
        ("open", None, 5),
        ("backwards", 10, 9),
    ]
    rows = [
        (0, "one two three", spans),
        (1, "no sections", None),
        (2, None, spans),
        (3, "a", [None]),
    ]
    docs_df = frame(
        spark, f"doc_id bigint, text string, sections {SECTIONS_SCHEMA}", rows
    ).coalesce(1)
    rows_by_id = collect_by_id(count_section_tokens(docs_df, codec, col("sections")))
    assert [tuple(s) for s in rows_by_id[0].sections if s.end > s.start] == [
        ("early", 0, 8, 2),
        ("late", 8, 13, 1),
    ]
    assert rows_by_id[1][1:] == (2, 0, 2, [])
    assert {section[1:] for section in rows_by_id[2].sections} == {(0, 0, 0)}
    assert rows_by_id[3][1:] == (1, 0, 1, [(None, 0, 0, 0)])


def test_field_tokens_are_counted_on_concatenated_text(spark, codec):
    docs_df = frame(
        spark,
        "doc_id bigint, prompt string, text string",
        [(0, "inter", "national"), (1, None, "yes")],
    )
    rows_by_id = collect_by_id(
        count_field_tokens(docs_df, ["prompt", "text"], codec, separator="")
    )
    assert rows_by_id[0][1:] == (1, 1, 0, [("prompt", 0, 5, 0), ("text", 5, 13, 1)])
    assert rows_by_id[1][1:] == (1, 0, 0, [("prompt", 0, 0, 0), ("text", 0, 3, 1)])
    assert collect_by_id(count_field_tokens(docs_df, ["prompt", "text"], codec))[0][
        1:4
    ] == (3, 0, 1)


def test_counts_tokens_per_line_on_sample_corpus(spark, corpus_dir, corpus, tokenizer):
    result_df = section_token_counts(spark, corpus_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    rows_by_id = collect_by_id(result_df)
    assert len(rows_by_id) == len(corpus)
    for doc in corpus:
        row, text = rows_by_id[doc["doc_id"]], doc["text"]
        assert [text[s.start : s.end] for s in row.sections] == text.splitlines(
            keepends=True
        )
        assert [s.name for s in row.sections] == ["title"] + ["paragraph"] * (
            len(row.sections) - 1
        )
        assert (
            sum(s.n_tokens for s in row.sections)
            == row.n_tokens
            == len(tokenizer.encode(text))
        )
    for doc in corpus[:100]:
        assert_token_counts_match(rows_by_id[doc["doc_id"]], doc["text"], tokenizer)


def test_handles_edge_case_rows_and_empty_input(spark, codec, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n\n\nb\n",
        " ".join(generate_random_words(1, 30_000)),
        "twice",
        "twice",
    ]
    rows = count_section_tokens(
        documents(spark, texts, [None] * len(texts)), codec
    ).collect()
    for row, text in zip(rows, texts, strict=True):
        assert_token_counts_match(row, text, tokenizer)
    assert count_section_tokens(documents(spark, []), codec).collect() == []
