"""Test spaced-seed overlap detection against a brute-force comparison of all alignments."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import regex

from cabpulse.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from cabpulse.llm.queries import benchmark_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_words,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import frame


def create_benchmark_df(spark, texts):
    return with_conflicting_columns(
        frame(spark, "item_id bigint, text string", enumerate(texts))
    )


def find_overlapping_items(texts: list[str], items: dict[int, str]) -> list[list[int]]:
    """Return the overlapping benchmark item ids for each text by checking every alignment with a matching word."""

    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())

    inverted_index = defaultdict(list)
    min_matches = {
        item_id: min(10, len(tokenize(text))) for item_id, text in items.items()
    }
    for item_id, text in items.items():
        for item_pos, word in enumerate(
            tokenize(text) if min_matches[item_id] >= 7 else []
        ):
            inverted_index[word].append((item_id, item_pos))

    def find_item_ids(text):
        matches = defaultdict(list)
        for text_pos, word in enumerate(tokenize(text)):
            for item_id, item_pos in inverted_index[word]:
                matches[item_id, text_pos - item_pos].append(text_pos)
        return {
            item_id
            for (item_id, _), positions in matches.items()
            for a, b in zip(positions, positions[min_matches[item_id] - 1 :])
            if b - a < 13
        }

    return [sorted(find_item_ids(text)) for text in texts]


def test_detects_overlap_with_any_three_substitutions_but_not_four(spark):
    item_words = generate_random_words(1, 13)
    substitutions = [*combinations(range(13), 3), *combinations(range(13), 4)]
    texts = [
        " ".join(
            "other" if i in positions else word for i, word in enumerate(item_words)
        )
        for positions in substitutions
    ]
    actual = collect_by_id(
        flag_contaminated(
            documents(spark, texts), create_benchmark_df(spark, [" ".join(item_words)])
        )
    )
    assert [actual[i].contaminated for i in range(len(substitutions))] == [
        len(positions) == 3 for positions in substitutions
    ]


def test_repetitive_texts_with_skewed_seeds_match_brute_force(spark, small_pieces):
    rng = random.Random(3)
    lengths = (6, 7, 9, 10, 11, 12, 13, 30, 70)
    items = {
        i: " ".join(rng.choices("abcd", k=length)) for i, length in enumerate(lengths)
    }
    texts = [
        " ".join(rng.choices("abcd", k=rng.randint(1, 120))) for _ in range(80)
    ] + list(items.values())
    expected = find_overlapping_items(texts, items)
    assert 20 < sum(map(bool, expected)) < 80
    actual = collect_by_id(
        flag_contaminated(
            documents(spark, texts), create_benchmark_df(spark, items.values())
        )
    )
    assert [actual[i].item_ids for i in range(len(texts))] == expected


def test_sample_corpus_matches_brute_force(spark, small_data):
    docs, items = (
        pq.read_table(f"{small_data}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    expected = find_overlapping_items(
        [doc["text"] for doc in docs], {item["item_id"]: item["text"] for item in items}
    )
    actual = collect_by_id(benchmark_contamination(spark, small_data))
    assert (
        any(expected) and [actual[doc["doc_id"]].item_ids for doc in docs] == expected
    )


def test_locates_overlap_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    item_words = generate_random_words(1, 20)
    text = (
        " ".join(generate_random_words(2, 100_000))
        + "\n"
        + ", ".join([*item_words[:8], "other", *item_words[9:]]).upper()
    )
    overlaps_df = find_overlaps(
        documents(spark, [text]),
        create_benchmark_df(spark, [None, " ".join(item_words), " ".join(item_words)]),
    )
    assert overlaps_df.collect() == [(0, 1, 100_000, 100_020, 19, 0.95)]


def test_drop_contaminated_preserves_clean_rows(spark):
    leaked_text = " ".join(generate_random_words(1, 15))
    clean_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, "twice", "twice", "no id"],
        [*range(len(EDGE_CASE_TEXTS)), 50, 50, None],
    )
    docs = clean_df.union(documents(spark, [leaked_text] * 4, [50, 60, 60, None]))
    result_df = drop_contaminated(
        docs, create_benchmark_df(spark, [*EDGE_CASE_TEXTS, leaked_text])
    )
    assert result_df.columns == docs.columns
    assert sorted(result_df.collect(), key=str) == sorted(clean_df.collect(), key=str)


def test_does_not_use_python_workers(spark, small_data):
    assert not uses_python_workers(lambda: benchmark_contamination(spark, small_data))


def test_empty_tables(spark):
    text = " ".join(generate_random_words(1, 15))
    assert flag_contaminated(
        documents(spark, [text]), create_benchmark_df(spark, [])
    ).collect() == [(0, False, [], 0, 0.0)]
    assert (
        flag_contaminated(
            documents(spark, []), create_benchmark_df(spark, [text])
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="No mask finds"):
        OverlapRule(masks=("######",))
    with pytest.raises(ValueError, match="shortest"):
        OverlapRule(min_item_words=4)
