"""Test that the Bloom filter has no false negatives and rejects most non-matching rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from cabpulse.llm import sieve
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("filter_words", "most_passed"), [(2, 20_000), (sieve.FILTER_WORDS, 210)]
)
def test_prefiltered_join_matches_left_join_even_with_saturated_filter(
    spark, monkeypatch, filter_words, most_passed
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", filter_words)
    left_df = spark.range(20_000)
    right_df = spark.range(0, 30_000, 100).withColumn("half", col("id") / 2)
    assert (
        200
        <= sieve.split_by_possible_match(left_df, right_df, "id")[0].count()
        <= most_passed
    )
    assert_same_rows(
        sieve.prefiltered_left_join(left_df, right_df, "id"),
        left_df.join(right_df, "id", "left"),
    )
