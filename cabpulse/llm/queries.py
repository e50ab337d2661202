"""Queries that run each corpus operator on the full tables of a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from cabpulse.llm.bpe import decoded, encode_documents, load_codec
from cabpulse.llm.decontamination import flag_contaminated
from cabpulse.llm.embedding_dedup import cluster_embeddings
from cabpulse.llm.jaccard_join import jaccard_join
from cabpulse.llm.language_id import identify_languages, train_language_profiles
from cabpulse.llm.language_model import score_documents, train_language_model
from cabpulse.llm.licenses import scan_licenses
from cabpulse.llm.personal_data import PII_KINDS, find_personal_data
from cabpulse.llm.quality import classify_quality
from cabpulse.llm.tables import read_corpus_table
from cabpulse.llm.token_counts import count_section_tokens

HELD_OUT_FOLD = 2


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with an attention model and a word-frequency baseline, holding out one of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7)
    model = train_language_model(docs.where(~held_out), load_codec())
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
        "perplexity",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality. The table has no URLs, so ``source`` serves as the host and ``lang`` as the path."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels, host=col("source"), path=col("lang"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document overlaps."""
    return flag_contaminated(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests for comparison with another tokenizer."""
    codec = load_codec()
    return encode_documents(
        read_corpus_table(spark, data_dir, "documents"), codec
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(decoded("token_ids", codec), 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's connected component of near-duplicates and its link count."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document, its title and each of its paragraphs."""
    return count_section_tokens(
        read_corpus_table(spark, data_dir, "documents"), load_codec()
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, holding out one of four folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    predictions_df = identify_languages(
        docs, train_language_profiles(docs.where(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's seed PII spans, and list them along with those discovered from context."""
    spans_df = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    seeds = F.filter("spans", lambda span: span["is_seed"])
    counts = [
        size(seeds) - size(array_remove(seeds["kind"], kind)) for kind in PII_KINDS
    ]
    return spans_df.select(
        "doc_id",
        *[
            count.cast("bigint").alias(f"n_{kind}")
            for kind, count in zip(PII_KINDS, counts)
        ],
        sha2(_format_spans(seeds), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
        (size(spans_df.spans) - size(seeds)).cast("bigint").alias("n_discovered"),
    )


def _is_held_out(folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(HELD_OUT_FOLD)


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
