"""Warehouse initialization from raw dumps when no prior state exists."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cabpulse import schemas
from cabpulse.functions.durations import duration_text, parse_duration
from cabpulse.functions.times import DAY_US, truncating_divide
from cabpulse.plans.landing import available_slots, read_position_dumps
from cabpulse.plans.loads import BackfillReport, backfill
from cabpulse.plans.state import get_latest_by_device_time, write_snapshot
from cabpulse.plans.warehouse import FACTS, QUARANTINE, STATE, Warehouse
from cabpulse.session import cached
from cabpulse.sources.positions import (
    reports_to_pings,
    validate_dumps,
    get_quarantine_rows,
)

SEEDS_TABLE = "seeds"


def initialize_warehouse(
    spark: SparkSession, dumps_path: str, warehouse_root: str, prefix_length: int = 1
) -> BackfillReport:
    """Seed the state from the earliest dump, which produces no facts, then backfill all later dumps.

    The seed is also saved as a JSON snapshot, bucketed by the first ``prefix_length`` characters of the taxi id.
    A warehouse with existing state is never reseeded, so a restart only loads unfinished slots.
    """
    warehouse = Warehouse(spark, warehouse_root)
    if not warehouse.store.has(STATE):
        if warehouse.store.has(FACTS):
            raise ValueError(
                f"The warehouse at {warehouse_root} has facts already, so it cannot start from a dump."
            )
        for first_slot in available_slots(spark, dumps_path)[:1]:
            _seed_state(
                warehouse,
                read_position_dumps(spark, dumps_path, [first_slot]),
                first_slot,
                prefix_length,
            )
    return backfill(
        spark,
        min(warehouse.finished_slots(), default=None),
        None,
        dumps_path,
        warehouse_root,
    )


def summarize_taxis(warehouse: Warehouse) -> DataFrame:
    """Return one row per taxi in the state, with its seed (if any), state row count and fact totals."""
    seeds_df = warehouse.store.read(SEEDS_TABLE, schema=schemas.STATE_SCHEMA).toDF(
        "taxi", "seed_time", "seed_status", "seed_operator"
    )
    taxis = warehouse.state().groupBy("taxi")
    taxis = taxis.agg(
        count("*").alias("state_rows"), F.max("timestamp_utc").alias("last_seen")
    )

    # Device clocks that are off by decades can overflow a sum of microseconds, so sum whole days separately.
    gap_us = col("gap_us")
    facts_by_taxi = (
        warehouse.facts()
        .withColumn("gap_us", parse_duration("delta_sum"))
        .groupBy(col("taxi_id").alias("taxi"))
    )
    totals_df = facts_by_taxi.agg(
        count("*").alias("fact_count"),
        F.sum("ping_count").alias("ping_count"),
        F.sum(truncating_divide(gap_us, DAY_US)).alias("days"),
        F.sum(gap_us % DAY_US).alias("rest"),
    )
    summary_df = (
        taxis.join(seeds_df, "taxi", "left").join(totals_df, "taxi", "left").fillna(0)
    )
    delta_sum = duration_text("rest", col("days")).alias("delta_sum")
    return summary_df.select(
        *seeds_df.columns,
        "state_rows",
        "last_seen",
        "fact_count",
        "ping_count",
        delta_sum,
    )


def _seed_state(
    warehouse: Warehouse, dump_df: DataFrame, slot: datetime, prefix_length: int
) -> None:
    """Commit the initial state and mark its slot as finished. Seed reports do not need a valid arrival time."""
    with cached(
        validate_dumps(dump_df).drop("device_time_text")
    ) as validated_df, warehouse.store.commit() as commit:
        quarantine_df = get_quarantine_rows(validated_df).where(
            col("reason") != "bad_arrival_time"
        )
        warehouse.write_slots(commit, QUARANTINE, quarantine_df, [slot])
        warehouse.write_slots(commit, FACTS, warehouse.facts([]), [slot])
        commit.replace(
            SEEDS_TABLE, get_latest_by_device_time(reports_to_pings(validated_df))
        )
        write_snapshot(
            commit, commit.read(SEEDS_TABLE), warehouse.store.version + 1, prefix_length
        )
        commit.replace(STATE, commit.read(SEEDS_TABLE))
