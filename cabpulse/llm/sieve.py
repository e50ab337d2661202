"""Bloom filter joins for very large tables in which few rows have a match.

A Bloom filter of the right side's join keys is broadcast, and only rows that pass it are shuffled. The filter has
at most ``FILTER_WORDS`` rows of two integers, regardless of the number of keys. The false positive rate is about
1% for up to roughly ten million keys; beyond that the filter prunes less, but results are unaffected.
Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

FILTER_WORDS = 1 << 21


def split_by_possible_match(
    rows: DataFrame, partners: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may occur in ``partners`` and those whose key definitely does not."""
    word_index, bit_mask = _place(partners[key])
    bloom_filter_df = broadcast(
        partners.groupBy(word_index.alias("filter_word")).agg(
            bit_or(bit_mask).alias("filter_bits")
        )
    )
    word_index, bit_mask = _place(col(key))
    might_contain = (word_index == col("filter_word")) & (
        col("filter_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return rows.join(bloom_filter_df, might_contain, "left_semi"), rows.join(
        bloom_filter_df, might_contain, "left_anti"
    )


def prefiltered_left_join(rows: DataFrame, partners: DataFrame, key: str) -> DataFrame:
    """Left join ``rows`` to ``partners``, scanning ``rows`` twice to avoid shuffling those that cannot match."""
    candidates_df, unmatched_df = split_by_possible_match(rows, partners, key)
    return candidates_df.join(partners, key, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _place(key: Column) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and its three-bit mask. Shift amounts are taken modulo 64."""
    key_hash = xxhash64(key)
    one = lit(1).cast("bigint")
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, shiftright(key_hash, shift).cast("int"))
        for shift in (40, 46, 52)
    )
    return key_hash.bitwiseAND(FILTER_WORDS - 1), first_bit.bitwiseOR(
        second_bit
    ).bitwiseOR(third_bit)
