"""Classifier features for labels signalled by a few keywords rather than by overall text statistics.

A marker is a word that occurs mostly in positively labelled texts. Markers are counted over all labelled texts and
kept in a DataFrame, so their number is unbounded. For the remaining texts, only words that pass a Bloom filter of
the markers are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    log,
    log1p,
    sqrt,
)

from cabpulse.llm.sieve import split_by_possible_match
from cabpulse.llm.texts import hashed_words
from cabpulse.operators.skew import salted_join
from cabpulse.session import materialize_lookup

# Number of pseudo-observations used to smooth each word's positive rate towards the global rate.
PRIOR_PSEUDO_COUNT = 2


def add_marker_features(df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Add marker ``features`` to ``df`` (``key``, nullable ``label``), computed from the ``text`` with the same key.

    The features measure total, per-character and maximum marker weight. Exact duplicates count as one labelled
    text. Weights are leave-one-out to prevent target leakage, so labelled rows look like unseen ones.
    """
    df = df.withColumn("text_hash", col("key.text_hash"))
    examples_df = df.where(col("label").isNotNull()).groupBy("text_hash")
    examples_df = materialize_lookup(
        examples_df.agg(F.min("key").alias("key"), avg("label").alias("label"))
    )
    (global_rate,) = examples_df.agg(
        (coalesce(F.sum("label"), lit(0)) + 1) / (count("*") + 2)
    ).first()

    word = explode(array_distinct(hashed_words())).alias("word")
    labelled_df, _ = split_by_possible_match(texts_df, examples_df, "key")
    counts_df = (
        labelled_df.join(examples_df, "key").select(word, "label").groupBy("word")
    )
    counts_df = counts_df.agg(count("*").alias("n"), F.sum("label").alias("total"))
    # Also keep words that only qualify as markers when one negative example is left out.
    min_count = greatest(col("n") - 1, "total")
    markers_df = materialize_lookup(
        counts_df.where(_marker_weight(min_count, col("total"), global_rate) > 0)
    )

    with_length_df = texts_df.select(
        "key.text_hash", length("text").alias("length"), "text"
    )
    candidates_df, _ = split_by_possible_match(
        with_length_df.select("text_hash", "length", word), markers_df, "word"
    )
    matched_df = salted_join(
        materialize_lookup(candidates_df.distinct()), markers_df, ["word"]
    ).join(examples_df, "text_hash", "left")
    own_counts = col("label").isNotNull().cast("int"), coalesce("label", lit(0))
    weight = _marker_weight(
        col("n") - own_counts[0], col("total") - own_counts[1], global_rate
    )
    feature_aggs = [
        log1p(F.sum(weight)),
        sqrt(F.sum(weight / col("length"))),
        F.max(weight),
    ]
    features_df = materialize_lookup(
        matched_df.groupBy("text_hash").agg(array(*feature_aggs).alias("features"))
    )
    features = coalesce("features", lit([0.0] * len(feature_aggs)))
    return (
        salted_join(df, features_df, ["text_hash"], "left")
        .withColumn("features", features)
        .drop("text_hash")
    )


def _marker_weight(n: Column, positives: Column, global_rate: float) -> Column:
    """Return the log odds ratio of a word's smoothed positive rate to ``(1 + global_rate) / 2``, floored at 0."""
    odds = (positives + PRIOR_PSEUDO_COUNT * global_rate) / (
        n - positives + PRIOR_PSEUDO_COUNT * (1 - global_rate)
    )
    return greatest(log(odds * (1 - global_rate) / (1 + global_rate)), lit(0.0))
