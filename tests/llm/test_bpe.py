"""Test the rank-array BPE encoder and the decoder against the ``tokenizers`` library."""

from __future__ import annotations

import os
import sys
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabpulse.llm.bpe import SHORT_WORD_BYTES, decoded, encode_documents, load_codec
from cabpulse.llm.queries import token_round_trip
from cabpulse.llm.texts import iter_text_blocks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_words,
)
from tests.support import frame, get_physical_plan

TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "aa",
        "th",
        "e",
        " ",
        "  ",
        "\n",
        "'s",
        "'",
        "1",
        "=",
        "é",
        "😀",
        "<|endoftext|>",
        "<|",
    ]
)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text() | st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), max_size=5)
)
def test_arbitrary_texts_match_reference_and_round_trip(codec, tokenizer, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.decode(ids).to_pylist() == texts


@pytest.mark.parametrize(
    "length", [2, 3, 5, SHORT_WORD_BYTES, SHORT_WORD_BYTES + 1, 20_001]
)
def test_ties_merge_leftmost_first_in_short_and_long_words(codec, tokenizer, length):
    words = [
        (unit * length)[:length]
        for unit in (
            "a",
            "ab",
            "=",
            " ",
            "7",
            "漢",
            "".join(generate_random_words(1, 50)),
        )
    ]
    assert codec.encode(pa.array(words)).to_pylist() == [
        encoding.ids for encoding in tokenizer.encode_batch(words)
    ]


def test_unicode_pretokenization_matches_reference(codec, tokenizer):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x40000, 23),
        sys.maxunicode,
    ]
    texts = [
        f"a{chr(code_point)}'s 1{chr(code_point)}  {chr(code_point)}"
        for code_point in code_points
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in tokenizer.encode_batch(texts)
    ]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300), max_size=12))
def test_decoding_invalid_sequences_matches_reference(codec, tokenizer, ids):
    id_lists = pa.array([ids], pa.list_(pa.int32()))
    assert codec.decode(id_lists).to_pylist() == [
        tokenizer.decode(ids, skip_special_tokens=False)
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_codec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_text_blocks_do_not_split_rows():
    texts = ["", "a" * 30, "b", "c" * 4, "", "d" * 9]
    blocks = [
        block["text"].to_pylist()
        for block in iter_text_blocks([pa.record_batch({"text": texts})], block_bytes=8)
    ]
    assert sum(blocks, []) == texts
    assert all(len("".join(block[1:])) <= 8 for block in blocks)


def test_sample_corpus_digests_match_reference(spark, corpus_dir, corpus, tokenizer):
    result_df = token_round_trip(spark, corpus_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    actual = collect_by_id(result_df)
    assert len(actual) == len(corpus)
    for doc in corpus:
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        ]
        assert actual[doc["doc_id"]][1:] == (len(ids), *digests)


def test_edge_case_and_duplicate_rows_round_trip(spark, codec):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_random_words(2, 100_000)),
        "twice",
        "twice",
        "no id",
    ]
    ids = [*range(len(texts) - 3), 99, 99, None]
    encoded_df = encode_documents(documents(spark, texts, ids), codec)
    decoded_rows = encoded_df.select("doc_id", decoded("token_ids", codec)).collect()
    assert decoded_rows == [(doc_id, text or "") for doc_id, text in zip(ids, texts)]


def test_decodes_nulls_and_empty_tables(spark, codec):
    ids_df = frame(spark, "ids array<int>", [(None,), ([],), ([None, 64, -5],)])
    assert [row[0] for row in ids_df.select(decoded("ids", codec)).collect()] == [
        "",
        "",
        "a",
    ]
    assert (
        encode_documents(documents(spark, []), codec)
        .select(decoded("token_ids", codec))
        .collect()
        == []
    )
