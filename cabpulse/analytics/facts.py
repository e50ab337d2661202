"""Audits, compaction and reports for the per-minute fact table.

Older loads were appended without deduplication, so the table contains fully duplicated loads, and a
minute that spans two loads has one row from each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    try_divide,
    when,
)

from cabpulse.functions.durations import MISSING_DURATION_TEXT, parse_duration
from cabpulse.functions.times import HOUR_US, MINUTE_US, floor_time, utc_date
from cabpulse.operators.pings import CONNECTION_TIMEOUT_US
from cabpulse.operators.skew import aggregate_per_key
from cabpulse.schemas import FACT_COLUMNS, FACT_KEY

DURATION_COLUMNS = {
    "min_us": "delta_min",
    "max_us": "delta_max",
    "sum_us": "delta_sum",
    "first_us": "last_connexion",
}


def numeric_facts(facts: DataFrame) -> DataFrame:
    """Deduplicate fact rows and parse their durations to microseconds (null where missing)."""
    deduplicated = aggregate_per_key(
        facts.select(FACT_COLUMNS), ["taxi_id"], lambda df: df.distinct()
    )
    duration_cols = [
        parse_duration(source_col).alias(name)
        for name, source_col in DURATION_COLUMNS.items()
    ]
    return deduplicated.select(*FACT_KEY, "ping_count", *duration_cols)


def get_first_facts(facts: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` rows, sorted by all fact columns."""
    return facts.orderBy(FACT_COLUMNS).limit(count)


def find_facts_with_missing_gap(facts: DataFrame) -> DataFrame:
    """Return rows whose minimum gap is null or the missing-duration sentinel."""
    return facts.where(
        col("delta_min").isNull() | (col("delta_min") == MISSING_DURATION_TEXT)
    )


def compact_facts(facts: DataFrame) -> DataFrame:
    """Merge facts into one row per key. ``first_us`` is null for split minutes because load order is unknown."""
    return (
        numeric_facts(facts)
        .groupBy(FACT_KEY)
        .agg(
            F.count("*").alias("load_count"),
            F.sum("ping_count").alias("ping_count"),
            F.min("min_us").alias("min_us"),
            F.max("max_us").alias("max_us"),
            F.sum("sum_us").alias("sum_us"),
            when(F.count("*") == 1, F.max("first_us")).alias("first_us"),
        )
    )


def compute_hourly_connectivity(
    facts: DataFrame, gap_threshold_us: int = MINUTE_US
) -> DataFrame:
    """Aggregate taxis, taxi-minutes, pings, maximum gap and minutes over the gap threshold per operator and hour."""
    per_taxi_minute = (
        numeric_facts(facts)
        .groupBy("taxi_id", "operator", "minute_start")
        .agg(
            F.sum("ping_count").alias("ping_count"), F.max("max_us").alias("max_gap_us")
        )
    )
    per_taxi_hour = per_taxi_minute.groupBy(
        "taxi_id", "operator", floor_time("minute_start", HOUR_US).alias("hour_start")
    ).agg(
        F.count("*").alias("taxi_minutes"),
        F.sum("ping_count").alias("ping_count"),
        F.max("max_gap_us").alias("max_gap_us"),
        count_if(col("max_gap_us") > gap_threshold_us).alias("broken_minutes"),
    )
    return per_taxi_hour.groupBy("operator", "hour_start").agg(
        F.count("*").alias("taxi_count"),
        F.sum("taxi_minutes").alias("taxi_minutes"),
        F.sum("ping_count").alias("ping_count"),
        F.max("max_gap_us").alias("max_gap_us"),
        F.sum("broken_minutes").alias("broken_minutes"),
    )


def compute_status_subtotals(facts: DataFrame) -> DataFrame:
    """Roll up taxis, pings and credited time by date, operator and status; ``depth`` counts the grouped columns."""
    rollup_cols = ["fact_date", "operator", "status"]
    with_date = numeric_facts(facts).withColumn("fact_date", utc_date("minute_start"))
    per_taxi = with_date.groupBy("taxi_id", *rollup_cols).agg(
        F.sum("ping_count").alias("pings"), F.sum("sum_us").alias("time")
    )
    return (
        per_taxi.rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            count_distinct("taxi_id").alias("taxi_count"),
            F.sum("pings").alias("ping_count"),
            coalesce(F.sum("time"), lit(0)).alias("credited_us"),
        )
        .select("depth", *rollup_cols, "taxi_count", "ping_count", "credited_us")
    )


def compute_daily_occupancy(
    facts: DataFrame, timeout_us: int = CONNECTION_TIMEOUT_US
) -> DataFrame:
    """Compute active minutes, connected time and the occupied share of that time per taxi and day.

    Connected time only includes rows whose gaps are all known, non-negative and at most ``timeout_us``.
    """
    connected_us = when(
        (col("min_us") >= 0) & (col("max_us") <= timeout_us), col("sum_us")
    )
    per_taxi_day = (
        numeric_facts(facts)
        .groupBy("taxi_id", utc_date("minute_start").alias("fact_date"))
        .agg(
            count_distinct("minute_start").alias("active_minutes"),
            F.sum(connected_us).alias("connected_us"),
            F.sum(when(col("status") == "occupied", connected_us)).alias("occupied_us"),
        )
    )
    return per_taxi_day.fillna(0).withColumn(
        "occupied_share", try_divide("occupied_us", "connected_us")
    )
