"""Mismatches between telemetry and the registry tables that make enrichment joins drop or duplicate pings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    lower,
    trim,
    when,
)

from cabpulse.operators.enrich import build_taxi_attributes
from cabpulse.operators.skew import find_hot_keys, salted_join
from cabpulse.sources.positions import CORE_FIELDS, flatten_positions
from cabpulse.sources.registry import Registers


def find_unmatched_taxis(pings: DataFrame, registers: Registers) -> DataFrame:
    """Return taxis whose pings are dropped by the enrichment joins.

    ``reason`` is ``unknown_taxi``, ``unknown_vehicle`` or ``unknown_permit``.
    """
    joined = registers.taxis
    for join_key, dimension in (
        ("vehicle_id", registers.vehicles),
        ("ads_id", registers.ads),
    ):
        known_ids = (
            dimension.select(col("id").alias(join_key))
            .distinct()
            .withColumn(f"known_{join_key}", lit(True))
        )
        joined = salted_join(
            joined, known_ids, find_hot_keys(registers.taxis, [join_key]), "left"
        )
    match_flags = (
        joined.fillna(False)
        .groupBy(col("id").alias("taxi"))
        .agg(
            bool_or("known_vehicle_id").alias("has_vehicle"),
            bool_or(col("known_vehicle_id") & col("known_ads_id")).alias("matched"),
        )
    )
    reason = (
        when(col("matched").isNull(), "unknown_taxi")
        .when(~col("has_vehicle"), "unknown_vehicle")
        .when(~col("matched"), "unknown_permit")
    )
    classified = (
        _aggregate_ping_stats(pings)
        .join(match_flags, "taxi", "left")
        .withColumn("reason", reason)
    )
    return classified.dropna(subset=["reason"]).select(
        "taxi", "reason", "ping_count", "last_received_at"
    )


def find_inactive_taxis(
    taxis: DataFrame, pings: DataFrame, position_dumps: DataFrame, state: DataFrame
) -> DataFrame:
    """Return registered taxis absent from both feeds, with their permit count and latest timestamp in ``state``."""
    active_taxis = (
        pings.select("taxi")
        .union(flatten_positions(position_dumps, CORE_FIELDS).select("taxi"))
        .distinct()
    )
    registered = taxis.groupBy(col("id").alias("taxi")).agg(
        count_distinct("ads_id").alias("permit_count")
    )
    last_seen = state.groupBy("taxi").agg(F.max("timestamp_utc").alias("last_seen"))
    return registered.join(active_taxis, "taxi", "left_anti").join(
        last_seen, "taxi", "left"
    )


def find_taxis_with_multiple_matches(
    pings: DataFrame, registers: Registers
) -> DataFrame:
    """Return taxis with multiple registry matches, whose pings fan out in the enrichment joins.

    ``variant_count`` is 1 if all matches have the same accessibility flag and permit sticker, in which case
    deduplication fixes the fan-out. Higher values indicate conflicting registry records.
    ``surplus_rows`` is the number of extra rows the fan-out produces.
    """
    attributes = build_taxi_attributes(registers)
    match_counts = (
        attributes.groupBy(attributes.columns)
        .count()
        .groupBy("taxi")
        .agg(F.sum("count").alias("match_count"), count("*").alias("variant_count"))
    )
    multi_matched = match_counts.where(col("match_count") > 1).join(
        _aggregate_ping_stats(pings).drop("last_received_at"), "taxi"
    )
    return multi_matched.withColumn(
        "surplus_rows", col("ping_count") * (col("match_count") - 1)
    )


def find_misspelled_taxi_ids(pings: DataFrame, taxis: DataFrame) -> DataFrame:
    """Return unregistered taxi IDs that match exactly one ``registered_id`` after trimming and lowercasing."""

    def normalize_id(column: str) -> Column:
        return lower(trim(column)).alias("spelling")

    normalized_ids = taxis.groupBy(normalize_id("id")).agg(
        F.min("id").alias("registered_id"), F.max("id").alias("other_id")
    )
    unambiguous = normalized_ids.where(col("registered_id") == col("other_id"))
    candidates = (
        _aggregate_ping_stats(pings)
        .select("*", normalize_id("taxi"))
        .join(unambiguous, "spelling")
    )
    return candidates.where(col("taxi") != col("registered_id")).select(
        "taxi", "registered_id", "ping_count"
    )


def _aggregate_ping_stats(pings: DataFrame) -> DataFrame:
    by_taxi = pings.dropna(subset=["taxi"]).groupBy("taxi")
    return by_taxi.agg(
        count("*").alias("ping_count"), F.max("received_at").alias("last_received_at")
    )
