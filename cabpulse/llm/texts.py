"""Shared helpers for the text operators: input column expressions and size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

BLOCK_BYTES = 4 << 20
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def hashed_words() -> Column:
    """Tokenize ``text`` into lowercase alphanumeric words and return a 64-bit hash of each."""
    return transform(
        regexp_extract_all(lower(sanitized_text()), lit(WORD_PATTERN), 0),
        lambda word: xxhash64(word),
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so that other input columns cannot collide with intermediate ones."""
    return docs.select(col("doc_id").cast("bigint"), sanitized_text())


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same id and sorts null ids last."""
    doc_id = col("doc_id").cast("bigint")
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64(sanitized_text()).alias("text_hash"),
    )


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that the optimizer cannot inline it into downstream filters and lambdas."""
    return explode(array(value))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of at most ``block_bytes`` of ``text`` plus one row."""
    for batch in batches:
        if batch.num_rows:
            block_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // block_bytes
            )
            for start, stop in pairwise(
                [0, *(np.flatnonzero(np.diff(block_ids)) + 1), batch.num_rows]
            ):
                yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``strings`` and each string's offset into it."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split ``texts`` on ASCII whitespace and return the flattened words and each text's offset into them."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    is_word = pc.binary_length(words).to_numpy() > 0
    if is_word.all():
        return words, offsets
    return words.filter(is_word), lengths_to_offsets(is_word)[offsets]
