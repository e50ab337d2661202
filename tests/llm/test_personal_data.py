"""Test PII seed matches against reference regexes, and context-based detection. All PII here is synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from cabpulse.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    redact_personal_data,
)
from cabpulse.llm.queries import personal_data_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_words,
    uses_python_workers,
)


def is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def is_ip(value: str) -> bool:
    return all(
        len(stripped := octet.lstrip("0")) < 4 and int(stripped or 0) <= 255
        for octet in value.split(".")
    )


REFERENCE_PATTERNS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
    (r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= sum(map(str.isdigit, value)) <= 15,
    ),
]


def find_reference_seeds(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, is_valid) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [
        (PII_KINDS[kind_index], start, end)
        for start, kind_index, end in sorted(matches)
    ]


def reference_redact(text: str | None, spans) -> str | None:
    segments, offset = [], 0
    for kind, start, end, *_ in spans:
        if start >= offset:
            segments.append(f"{text[offset:start]}[{kind.upper()}]")
        offset = max(offset, end)
    return text and "".join(segments) + text[offset:]


def test_seeds_and_redaction_match_reference_on_random_text(spark, small_pieces):
    rng = random.Random(1)
    fragments = [
        "1",
        "25",
        "007",
        "256",
        "1.2.",
        "4111 1111 1111 1111",
        "+1 (555) 01",
        "0000",
        "a@b.c",
        "x",
        "😀",
        "﻿",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices([*fragments, *"..  --+@_()\n"], k=40)) for _ in range(1_500)
    ]
    docs_df = documents(spark, texts)
    detected = collect_by_id(find_personal_data(docs_df))
    redacted = collect_by_id(redact_personal_data(docs_df))
    assert {span.kind for row in detected.values() for span in row.spans} == set(
        PII_KINDS
    )
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in detected[doc_id].spans if span.is_seed
        ] == find_reference_seeds(text)
        assert redacted[doc_id].text == reference_redact(text, detected[doc_id].spans)


def test_seeds_match_reference_on_sample_corpus(spark, corpus_dir, corpus):
    detected = collect_by_id(personal_data_spans(spark, corpus_dir))
    assert len(detected) == len(corpus)
    for doc in corpus:
        row, seeds = detected[doc["doc_id"]], find_reference_seeds(doc["text"])
        serialized_seeds = [":".join(map(str, span)) for span in seeds]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in seeds) for kind in PII_KINDS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_seeds).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_seeds
        ] == serialized_seeds


def test_context_bootstrapping_detects_pii_in_two_steps_and_ignores_other_numbers(
    spark, small_pieces
):
    words = generate_random_words(1, 400)
    local_numbers = [f"555-01{number:02}" for number in range(20)]
    texts = [f"call me on +1 202 555 0{number:03}" for number in range(150)]
    texts += [f"call me on {number}" for number in local_numbers] + [
        f"Fax: {number}" for number in local_numbers
    ]
    texts += [f"write to user{number}@example.com" for number in range(12)]
    texts += [f"order {9_000_000 + number}" for number in range(30)] + [
        "order +1 202 555 0999"
    ]
    expected_kinds = {
        "Fax: 555-0199": "phone",
        "elsewhere 555-0199": "phone",
        "write to jo[at]example[dot]com": "email",
        "call me on 2024-02-29": None,
        "order 9000001": None,
    }
    texts = [f"{words.pop()}, {text}" for text in [*expected_kinds, *texts]]
    detected = collect_by_id(find_personal_data(documents(spark, texts)))
    for doc_id, (snippet, kind) in enumerate(expected_kinds.items()):
        spans = [
            (span.kind, texts[doc_id][span.start : span.end], span.is_seed)
            for span in detected[doc_id].spans
        ]
        assert spans == ([(kind, snippet.split()[-1], False)] if kind else [])
    assert (
        0.6
        <= detected[0].spans[0].confidence
        < detected[len(expected_kinds) + 150].spans[0].confidence
        < 1
    )


def test_context_patterns_are_not_learned_from_duplicate_texts(spark):
    detected = collect_by_id(
        find_personal_data(
            documents(spark, ["see 1234567", *["see +1 202 555 0100"] * 50])
        )
    )
    assert detected[0].spans == []


def test_redacts_texts_with_long_character_runs_and_many_spans(spark):
    runs = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "+1" + "(" * 300_000,
        "a1" * 150_000,
        "1." * 3 + "x",
    ]
    texts = [f"{run}; a@b.c" for run in runs] + [
        "a@b" + ".c" * 100_000,
        "é a@b.c" * 20_000,
    ]
    redacted = collect_by_id(redact_personal_data(documents(spark, texts)))
    expected = [f"{run}; [EMAIL]" for run in runs] + ["[EMAIL]", "é [EMAIL]" * 20_000]
    assert [redacted[doc_id].text for doc_id in range(len(texts))] == expected


def test_redaction_preserves_duplicate_rows_null_ids_and_other_columns(spark):
    ids = [1, 1, 1, None, None]
    redacted_df = redact_personal_data(
        documents(spark, ["a@b.c", "a@b.c", "at 10.0.0.1", "a@b.c", None], ids)
    )
    expected_df = documents(
        spark, ["[EMAIL]", "[EMAIL]", "at [IP]", "[EMAIL]", None], ids
    )
    assert redacted_df.columns == expected_df.columns
    assert sorted(redacted_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_does_not_use_python_workers(spark, small_data):
    assert not uses_python_workers(lambda: personal_data_spans(spark, small_data))


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
