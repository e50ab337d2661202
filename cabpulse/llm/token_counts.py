"""Token counts per field or section of a document, computed by tokenizing the full text once.

Tokenizing sections separately would produce different tokens at their boundaries, so the counts would not
sum to the document's token count. Instead, each token's character span is interval-joined to the sections,
and an ``OverlapRule`` assigns the tokens that cross a boundary. Both sides of the join are sorted and come
from the same row, so it runs as a merge within the task and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from enum import Enum
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, length, lit, struct

from cabpulse.llm.bpe import BytePairCodec
from cabpulse.llm.texts import (
    get_string_buffers,
    to_list_array,
    lengths_to_offsets,
    expand_run_lengths,
    iter_text_blocks,
    sanitized_text,
)

BLOCK_BYTES = 2 << 20
SECTIONS_SCHEMA = "array<struct<name string, start bigint, end bigint>>"
TOKEN_COUNTS_SCHEMA = """
    doc_id bigint, n_tokens bigint, n_crossing bigint, n_unassigned bigint,
    sections array<struct<name string, start bigint, end bigint, n_tokens bigint>>
"""


class OverlapRule(Enum):
    """Rule for assigning a token that overlaps multiple sections."""

    FIRST = "the first of them"
    LAST = "the last of them"
    MAJORITY = "the one with most of its characters, and of several such the first"


def count_section_tokens(
    docs: DataFrame,
    codec: BytePairCodec,
    sections: Column | None = None,
    rule: OverlapRule = OverlapRule.MAJORITY,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_crossing``, ``n_unassigned`` and per-section token counts for each row.

    ``sections`` is an array of (name, start, end) in code points, with an exclusive end. By default, the first
    line is the ``title`` and each subsequent line is a ``paragraph``, including its line break. ``n_crossing``
    counts tokens that overlap multiple sections and are assigned by ``rule``; ``n_unassigned`` counts tokens
    that overlap none. The section counts and ``n_unassigned`` always sum to ``n_tokens``.

    Sections are returned in text order and clipped to the text bounds. If two overlap, the one that starts
    first keeps the overlapping range. A section with a null bound is empty. Null text is treated as empty, a
    null array has no sections, and rows with duplicate or null IDs are counted normally. Other columns are dropped.
    """
    section_cols = (
        [] if sections is None else [sections.cast(SECTIONS_SCHEMA).alias("sections")]
    )
    input_df = docs.select(
        col("doc_id").cast("bigint"), sanitized_text(), *section_cols
    )
    return input_df.mapInArrow(
        partial(_count_batches, codec=codec, rule=rule), TOKEN_COUNTS_SCHEMA
    )


def count_field_tokens(
    df: DataFrame,
    fields: Sequence[str],
    codec: BytePairCodec,
    separator: str = "\n",
    rule: OverlapRule = OverlapRule.MAJORITY,
) -> DataFrame:
    """Count tokens per field after concatenating ``fields`` with ``separator``. Null fields are treated as empty."""
    values = [coalesce(col(field).cast("string"), lit("")) for field in fields]
    spans, start = [], lit(0)
    for field, value in zip(fields, values):
        spans.append(
            struct(
                lit(field).alias("name"),
                start.alias("start"),
                (start + length(value)).alias("end"),
            )
        )
        start += length(value) + len(separator)
    docs = df.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        array(*spans).alias("spans"),
    )
    return count_section_tokens(docs, codec, col("spans"), rule)


def _count_batches(
    batches: Iterator[pa.RecordBatch], codec: BytePairCodec, rule: OverlapRule
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        texts = block["text"]
        text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        sections = (
            block["sections"]
            if "sections" in block.schema.names
            else _line_sections(texts)
        )
        doc_idx, names, starts, ends = _flatten_sections(sections, text_offsets)

        token_ids = codec.encode(texts)
        overlap_counts, section_idx = _assign_tokens_to_sections(
            *_token_spans(texts, token_ids, codec), starts, ends, rule
        )
        token_offsets = token_ids.offsets.to_numpy().astype(np.int64)
        section_fields = {
            "name": names,
            "start": starts - text_offsets[doc_idx],
            "end": ends - text_offsets[doc_idx],
            "n_tokens": np.bincount(section_idx, minlength=len(doc_idx)),
        }
        section_offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(texts)))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_tokens": np.diff(token_offsets),
                "n_crossing": np.diff(
                    np.flatnonzero(overlap_counts > 1).searchsorted(token_offsets)
                ),
                "n_unassigned": np.diff(
                    np.flatnonzero(overlap_counts == 0).searchsorted(token_offsets)
                ),
                "sections": to_list_array(
                    section_offsets, pa.record_batch(section_fields).to_struct_array()
                ),
            }
        )


def _line_sections(texts: pa.StringArray) -> pa.ListArray:
    lines = pc.split_pattern(texts, "\n")
    line_counts = lines.value_lengths().to_numpy()
    doc_idx, line_idx = expand_run_lengths(line_counts)
    lengths = pc.utf8_length(lines.flatten()).to_numpy() + (
        line_idx < line_counts[doc_idx] - 1
    )
    line_offsets = lengths_to_offsets(lengths)
    starts = line_offsets[:-1] - line_offsets[lengths_to_offsets(line_counts)[doc_idx]]
    names = pc.if_else(line_idx == 0, "title", "paragraph")
    sections = pa.record_batch(
        {"name": names, "start": starts, "end": starts + lengths}
    ).filter(lengths > 0)
    return to_list_array(
        lengths_to_offsets(lengths > 0)[lengths_to_offsets(line_counts)],
        sections.to_struct_array(),
    )


def _flatten_sections(
    sections: pa.ListArray, text_offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Return each section's document index, name, start and end, as sorted, disjoint spans of the concatenated texts."""
    doc_idx, _ = expand_run_lengths(sections.value_lengths().fill_null(0).to_numpy())
    names, starts, ends = sections.flatten().flatten()
    ends = pc.if_else(starts.is_null(), 0, ends)
    doc_lengths = np.diff(text_offsets)[doc_idx]
    doc_starts = text_offsets[doc_idx]
    starts = starts.fill_null(0).to_numpy().clip(0, doc_lengths)
    ends = ends.fill_null(0).to_numpy().clip(starts, doc_lengths)

    order = np.lexsort((starts, doc_idx))
    ends = np.maximum.accumulate(doc_starts + ends[order])
    starts = np.maximum(doc_starts + starts[order], np.append(0, ends)[:-1])
    return doc_idx, names.take(order), starts, ends


def _token_spans(
    texts: pa.StringArray, token_ids: pa.ListArray, codec: BytePairCodec
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's character span. A multi-byte character split across tokens is included in each span."""
    data, _ = get_string_buffers(texts)
    cumulative_chars = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)
    byte_offsets = lengths_to_offsets(
        pc.binary_length(codec.token_bytes).to_numpy()[token_ids.values.to_numpy()]
    )
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def _assign_tokens_to_sections(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: OverlapRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of sections each token overlaps, and the assigned section of each token that overlaps any."""
    non_empty = np.flatnonzero(ends > starts)
    starts, ends = starts[non_empty], ends[non_empty]
    assigned = ends.searchsorted(token_starts, side="right")
    overlap_counts = starts.searchsorted(token_ends) - assigned

    crossing = np.flatnonzero(overlap_counts > 1)
    if rule is OverlapRule.LAST:
        assigned[crossing] += overlap_counts[crossing] - 1
    elif rule is OverlapRule.MAJORITY:
        crossing_idx, positions = expand_run_lengths(overlap_counts[crossing])
        token_idx = crossing[crossing_idx]
        section_idx = assigned[token_idx] + positions
        overlap_chars = np.minimum(
            token_ends[token_idx], ends[section_idx]
        ) - np.maximum(token_starts[token_idx], starts[section_idx])
        assigned[crossing] = section_idx[np.lexsort((-overlap_chars, token_idx))][
            positions == 0
        ]
    return overlap_counts, non_empty[assigned[overlap_counts > 0]]
