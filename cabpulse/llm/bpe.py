"""Byte-level BPE encoding and decoding with contiguous rank arrays.

Each word is stored as an array of token ids and an array of merge ranks for its adjacent token pairs. Each
step finds the lowest rank, merges that pair and updates the two neighbouring ranks. Words with the same
token count are stacked into a matrix and merged in one vectorized step, and repeated words within a block
of texts are encoded only once. No shuffle is required.
"""

from __future__ import annotations

import heapq
import json
import os
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain, count, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from cabpulse.llm.texts import (
    get_string_buffers,
    to_list_array,
    lengths_to_offsets,
    iter_text_blocks,
    select_id_and_text,
)

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"

# Byte-level pre-tokenization pattern: contractions, letters, digits, punctuation and symbols, whitespace.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Scanning for the lowest rank is quadratic in word length, so longer words use a heap instead.
SHORT_WORD_BYTES = 128
NO_MERGE = np.iinfo(np.uint32).max
DECODE_BATCH_ROWS = 256


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE vocabulary stored as flat arrays (a few megabytes) and shipped to the executors with each job."""

    token_bytes: pa.BinaryArray
    id_of_byte: np.ndarray
    pair_of_rank: pd.Index
    id_of_rank: np.ndarray
    special_ids: dict[str, int]
    too_new: frozenset[str]

    @property
    def size(self) -> int:
        """The vocabulary size."""
        return len(self.token_bytes)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as token ids. Special token strings map to their special token ids."""
        words = pa.array(
            map(self._words, texts.to_pylist()), pa.list_(pa.string()), size=len(texts)
        )
        dict_encoded = words.flatten().dictionary_encode()
        ids = self.encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(
            ids.offsets.to_numpy()[words.offsets.to_numpy()], ids.values
        )

    def encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode each word as token ids, without further pre-tokenization."""
        data, offsets = get_string_buffers(words)
        byte_ids = self.id_of_byte[data]
        lengths = np.diff(offsets)
        is_special = pc.is_in(
            words, pa.array(list(self.special_ids), pa.string())
        ).to_numpy(zero_copy_only=False)
        is_short = (lengths <= SHORT_WORD_BYTES) & ~is_special

        merged = list(
            self._merge_short_words(byte_ids, offsets, np.where(is_short, lengths, 0))
        )
        for word_idx in np.flatnonzero(~is_short):
            if is_special[word_idx]:
                ids = [self.special_ids[words[word_idx].as_py()]]
            else:
                ids = self._merge_long_word(
                    byte_ids[offsets[word_idx] : offsets[word_idx + 1]]
                )
            merged.append((np.array([word_idx]), np.array([ids])))

        token_counts = np.zeros(len(words), np.int64)
        for rows, ids in merged:
            token_counts[rows] = ids.shape[1]
        token_offsets = lengths_to_offsets(token_counts)
        values = np.empty(token_offsets[-1], np.int32)
        for rows, ids in merged:
            values[token_offsets[rows, None] + np.arange(ids.shape[1])] = ids
        return to_list_array(token_offsets, values)

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text. Unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < self.size)
        data, token_offsets = get_string_buffers(self.token_bytes.take(ids[is_valid]))
        text_offsets = token_offsets[
            lengths_to_offsets(is_valid)[
                lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
            ]
        ]
        texts = [
            data[start:stop].tobytes().decode(errors="replace")
            for start, stop in pairwise(text_offsets)
        ]
        return pa.array(texts, pa.string())

    def _words(self, text: str) -> list[str]:
        special_tokens = sorted(
            (token for token in self.special_ids if token in text),
            key=len,
            reverse=True,
        )
        if not special_tokens:
            return self._plain_words(text)
        segments = regex.split(f"({'|'.join(map(regex.escape, special_tokens))})", text)
        return list(
            chain(
                *(
                    (
                        [segment]
                        if segment in special_tokens
                        else self._plain_words(segment)
                    )
                    for segment in segments
                )
            )
        )

    def _plain_words(self, text: str) -> list[str]:
        if text.isascii() or self.too_new.isdisjoint(text):
            return WORD_PATTERN.findall(text)
        masked_text = text.translate(
            {ord(char): "!" for char in self.too_new.intersection(text)}
        )
        return [
            text[slice(*match.span())] for match in WORD_PATTERN.finditer(masked_text)
        ]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each token pair. Unknown pairs give -1, which wraps around to ``NO_MERGE``."""
        pair_keys = left.astype(np.int64) * self.size + right
        return (
            self.pair_of_rank.get_indexer(pair_keys.ravel())
            .astype(np.uint32)
            .reshape(pair_keys.shape)
        )

    def _merge_short_words(
        self, byte_ids: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and their token ids. A word is added once the matrix width shrinks to its length."""
        max_width = lengths.max(initial=1)
        word_idx = np.empty(0, np.int64)
        tokens, ranks = np.empty((0, max_width), np.int32), np.empty(
            (0, max_width - 1), np.uint32
        )
        for width in range(max_width, 0, -1):
            new_idx = np.flatnonzero(lengths == width)
            new_tokens = byte_ids.take(offsets[new_idx, None] + np.arange(width))
            word_idx, tokens = np.concatenate([word_idx, new_idx]), np.concatenate(
                [tokens, new_tokens]
            )
            if width == 1:
                break
            ranks = np.concatenate(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            boundary = ranks.argmin(axis=1)
            min_rank = ranks.take(np.arange(len(word_idx)) * (width - 1) + boundary)
            finished, active = np.flatnonzero(min_rank == NO_MERGE), np.flatnonzero(
                min_rank != NO_MERGE
            )
            yield word_idx.take(finished), tokens.take(finished, axis=0)
            word_idx, *state = (
                values.take(active, axis=0)
                for values in (word_idx, tokens, ranks, boundary, min_rank)
            )
            tokens, ranks = self._delete_boundary(*state)
        yield word_idx, tokens

    def _delete_boundary(
        self,
        tokens: np.ndarray,
        ranks: np.ndarray,
        boundary: np.ndarray,
        merge_rank: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the token pair at ``boundary`` in each row, compact the arrays and update the adjacent ranks."""
        rows = np.arange(len(tokens))
        width = tokens.shape[1] - 1
        tokens = np.delete(tokens, rows * (width + 1) + boundary)
        token_idx = rows * width + boundary
        rank_idx = rows * (width - 1) + boundary
        ranks = np.delete(ranks, token_idx)
        tokens[token_idx] = self.id_of_rank.take(merge_rank)
        for offset, has_neighbour in ((-1, boundary > 0), (0, boundary < width - 1)):
            changed_rows = np.flatnonzero(has_neighbour)
            left = token_idx.take(changed_rows) + offset
            ranks[rank_idx.take(changed_rows) + offset] = self._ranks(
                tokens.take(left), tokens.take(left + 1)
            )
        return tokens.reshape(len(rows), width), ranks.reshape(len(rows), width - 1)

    def _merge_long_word(self, byte_ids: np.ndarray) -> list[int]:
        """Merge one word using a linked list and a min-heap, in the same order as ``_merge_short_words``."""
        tokens, length = byte_ids.tolist(), len(byte_ids)
        ranks = [*self._ranks(byte_ids[:-1], byte_ids[1:]).tolist(), NO_MERGE]
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos] = int(self.id_of_rank[rank]), None
            ranks[pos] = ranks[removed_pos] = NO_MERGE
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < length:
                    pair_key = tokens[left] * self.size + tokens[next_pos[left]]
                    ranks[left] = (
                        self.pair_of_rank.get_loc(pair_key)
                        if pair_key in self.pair_of_rank
                        else NO_MERGE
                    )
                    if ranks[left] != NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token is not None]


def load_codec(path: str | None = None) -> BytePairCodec:
    """Load a codec from a ``tokenizers`` JSON file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")

    vocab = spec["model"]["vocab"]
    alphabet = _build_byte_alphabet()
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    to_latin1 = {ord(symbol): byte for byte, symbol in enumerate(alphabet)}
    bytes_by_id = {
        i: text.translate(to_latin1).encode("latin-1")
        for text, i in vocab.items()
        if text not in special_ids
    }
    bytes_by_id |= {i: text.encode() for text, i in special_ids.items()}
    vocab_size = max(bytes_by_id) + 1
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]
    return BytePairCodec(
        token_bytes=pa.array(
            [bytes_by_id.get(i, b"") for i in range(vocab_size)], pa.binary()
        ),
        id_of_byte=np.array([vocab[symbol] for symbol in alphabet], np.int32),
        pair_of_rank=pd.Index(
            [vocab[left] * vocab_size + vocab[right] for left, right in merges],
            dtype=np.int64,
        ),
        id_of_rank=np.array([vocab[left + right] for left, right in merges], np.int32),
        special_ids=special_ids,
        too_new=_get_unsupported_unicode_chars(),
    )


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row of ``docs``, matching the ``tokenizers`` library's output.

    Null or empty texts produce no tokens, and texts are never truncated. Rank ties merge the leftmost pair first.
    Rows with duplicate or null ids are encoded normally, and all other columns are dropped.
    """
    return select_id_and_text(docs).mapInArrow(
        partial(_encode_batches, codec=codec), "doc_id bigint, token_ids array<int>"
    )


def decoded(token_ids: Column | str, codec: BytePairCodec) -> Column:
    """Decode a column of token id arrays to text. A null array decodes to an empty string."""

    @arrow_udf("string")
    def decode_tokens(id_lists: pa.Array) -> pa.Array:
        starts = range(0, max(len(id_lists), 1), DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            [codec.decode(id_lists.slice(start, DECODE_BATCH_ROWS)) for start in starts]
        )

    return decode_tokens(token_ids)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], codec: BytePairCodec
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "token_ids": codec.encode(block["text"])}
        )


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: visible Latin-1 to itself, the rest to U+0100 and up."""
    placeholders = map(chr, count(256))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(placeholders)
        for byte in range(256)
    ]


@cache
def _get_unsupported_unicode_chars() -> frozenset[str]:
    """Return recently added Unicode letters and digits that ``tokenizers`` still treats as punctuation."""
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    recent_chars = [
        char for char in alphanumerics if unicodedata.category(char) == "Cn"
    ]
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    return frozenset(
        char
        for char in recent_chars
        if len(pre_tokenizer.pre_tokenize_str(f"!{char}")) == 1
    )
