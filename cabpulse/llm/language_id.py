"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) in descending order of frequency. Each document
is assigned the language whose profile has the smallest out-of-place distance to its own. Training shuffles only
n-gram counts, pre-aggregated per block of texts, and prediction requires no shuffle.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, row_number, struct

from cabpulse.llm.texts import iter_text_blocks, sanitized_text

UNDETERMINED = "und"
PROFILE_SIZE = 400
MAX_LANGUAGES = 1_000
MIN_SCORE = 0.1
BLOCK_BYTES = 1 << 20
STRETCH_CHARACTERS = 2 << 20

# An n-gram's code points are packed into one integer, left-aligned so that integer order is lexicographic order.
CODE_POINT_BITS = 21
BLANK = ord(" ")
LETTER_PLANES_END = 0x40000


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram ranks by language: ``ranks`` has a row per sorted ``grams`` entry and a column per language, -1 if absent."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int
    alphabet: np.ndarray

    def identify(self, text: str) -> tuple[str, float]:
        """Return the closest language and its score, which is one minus the normalized out-of-place distance."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(text, self.alphabet)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        row_indices = self.grams.searchsorted(profile).clip(max=len(self.grams) - 1)
        ranks = self.ranks[row_indices]
        in_profile = (self.grams[row_indices] == profile)[:, None] & (ranks >= 0)
        distances = np.where(
            in_profile, np.abs(ranks - np.arange(len(profile))[:, None]), self.size
        ).sum(axis=0)
        return self.languages[distances.argmin()], 1 - distances.min() / (
            self.size * len(profile)
        )


def train_language_profiles(
    labeled_df: DataFrame, size: int = PROFILE_SIZE
) -> LanguageProfiles:
    """Build one profile per ``lang`` from the full ``text`` of every row with a non-null ``lang``.

    Frequency ties are broken alphabetically, and duplicate rows are all counted. More than ``MAX_LANGUAGES``
    labels raise ``ValueError``, which bounds the data collected to the driver and sent to the executors.
    """
    training_df = labeled_df.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitized_text()
    )
    counts_df = training_df.mapInArrow(
        partial(_count_ngram_batches, alphabet=_build_normalization_table()),
        "lang string, gram bigint, n bigint",
    )
    totals_df = counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # Spark applies the rank filter within each partition before shuffling by language.
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    top_ngrams_df = totals_df.select("lang", "gram", rank.alias("rank")).where(
        col("rank") <= size
    )
    top_ngrams = top_ngrams_df.limit(MAX_LANGUAGES * size + 1).toArrow()

    languages, language_indices = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values.")
    ngrams, ngram_indices = np.unique(
        top_ngrams["gram"].to_numpy(), return_inverse=True
    )
    ranks = np.full((len(ngrams), len(languages)), -1, np.min_scalar_type(-size))
    ranks[ngram_indices, language_indices] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(
        tuple(languages), ngrams, ranks, size, _build_normalization_table()
    )


def identify_languages(docs_df: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for every row, based only on its full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if ``profiles`` is empty.
    Ties between languages are broken alphabetically. Duplicate rows each get a prediction, and other
    columns are dropped.
    """
    return docs_df.select(
        "doc_id", _predict_language(profiles).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_identified_documents(
    docs_df: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop rows that are ``und`` or score below ``min_score``, and return the rest unchanged."""
    predictions_df = docs_df.select(
        struct("*").alias("row"), _predict_language(profiles).alias("verdict")
    )
    is_identified = (col("verdict.lang_pred") != UNDETERMINED) & (
        col("verdict.score") >= min_score
    )
    return predictions_df.where(is_identified).select("row.*")


def _predict_language(profiles: LanguageProfiles) -> Column:
    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        predictions = [profiles.identify(text.as_py()) for text in texts]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    # Mark the UDF nondeterministic, or the optimizer may duplicate the call in every filter that uses its result.
    return identify.asNondeterministic()(sanitized_text())


def _count_ngram_batches(
    batches: Iterator[pa.RecordBatch], alphabet: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        for language in block["lang"].unique():
            texts = block["text"].filter(pc.equal(block["lang"], language))
            ngrams, counts = _count_ngrams(" ".join(texts.to_pylist()), alphabet)
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(ngrams)), "gram": ngrams, "n": counts}
            )


def _count_ngrams(text: str, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted n-grams of ``text`` and their counts, padding each word with a space on both sides."""
    padded = f" {text}  "
    chunk_starts = range(0, len(text) + 1, STRETCH_CHARACTERS)
    chunk_counts = [
        _count_chunk_ngrams(padded[start : start + STRETCH_CHARACTERS + 2], alphabet)
        for start in chunk_starts
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    ngrams, ngram_indices = np.unique(ngrams, return_inverse=True)
    return ngrams, np.bincount(ngram_indices, counts).astype(np.int64)


def _count_chunk_ngrams(
    text: str, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count a chunk's n-grams, excluding those starting in the last two characters, which overlap the next chunk."""
    codes = alphabet.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    ).astype(np.int64)
    first_is_letter = codes[:-2] != BLANK
    second_is_letter = codes[1:-1] != BLANK
    unigrams = codes[:-2] << 2 * CODE_POINT_BITS
    bigrams = unigrams | codes[1:-1] << CODE_POINT_BITS
    ngrams = [
        unigrams[first_is_letter],
        bigrams[first_is_letter | second_is_letter],
        (bigrams | codes[2:])[second_is_letter],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and combining marks and maps the rest to a space."""
    characters = map(chr, range(LETTER_PLANES_END))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else BLANK
            for c in characters
        ],
        np.int32,
    )
