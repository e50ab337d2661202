"""Preprocess raw documents into token ids for language model training.

Each stage takes a session, the previous stage's output and the data directory. Its result is materialized
to shared storage and read back, so losing an executor only requires recomputing part of one stage.

All stages accept empty tables, nulls in any column and extra columns. All but the last preserve extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from cabpulse.llm.bpe import encode_documents, load_codec
from cabpulse.llm.decontamination import drop_contaminated
from cabpulse.llm.jaccard_join import drop_near_duplicates
from cabpulse.llm.language_id import (
    filter_identified_documents,
    train_language_profiles,
)
from cabpulse.llm.personal_data import redact_personal_data
from cabpulse.llm.tables import read_corpus_table
from cabpulse.session import materialize_lookup


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train profiles on the labelled languages and drop texts that are null, have no letters or match no profile."""
    return filter_identified_documents(docs, train_language_profiles(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact duplicates, near-duplicates and repeated rows, keeping one row with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the data directory's benchmark table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders and recompute ``n_chars``. No rows are dropped."""
    return redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for every row. A null text has no tokens."""
    return encode_documents(docs, load_codec()).withColumn(
        "n_tokens", size("token_ids").cast("bigint")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_lookup(stage(spark, docs, sf_dir))
    return docs
