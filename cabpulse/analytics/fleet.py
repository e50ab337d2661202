"""Fleet-wide per-minute metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
    struct,
    try_divide,
)

from cabpulse.functions.times import (
    MINUTE_US,
    ceil_time,
    floor_time,
    micros_between,
    add_micros,
    time_sequence,
)
from cabpulse.operators.enrich import join_vehicles
from cabpulse.operators.pings import (
    ARRIVAL_ORDER,
    CONNECTION_TIMEOUT_US,
    DEVICE_ORDER,
    deduplicate_pings,
    build_ping_timeline,
)
from cabpulse.operators.timeline import next_row


def compute_status_time_by_minute(
    pings: DataFrame, timeout_us: int = CONNECTION_TIMEOUT_US
) -> DataFrame:
    """Compute total fleet time per clock minute and status.

    The device-time interval between consecutive deduplicated pings is attributed to the earlier ping's status
    and split across the minutes it overlaps. Intervals longer than ``timeout_us`` or with a null status are excluded.
    """
    start = col("timestamp_utc")
    end = col("following.timestamp_utc")
    intervals = (
        build_ping_timeline(pings, DEVICE_ORDER, "status")
        .annotate(following=next_row("timestamp_utc"))
        .rows()
    )
    valid_intervals = intervals.where(
        col("status").isNotNull() & (micros_between(start, end) <= timeout_us)
    )
    exploded = valid_intervals.withColumn(
        "minute_start", explode(time_sequence(floor_time(start), add_micros(end, -1)))
    )

    overlap_us = micros_between(
        greatest(start, "minute_start"),
        least(end, add_micros("minute_start", MINUTE_US)),
    )
    per_taxi = exploded.groupBy("taxi", "minute_start", "status").agg(
        F.sum(overlap_us).alias("covered_us")
    )
    return per_taxi.groupBy("minute_start", "status").agg(
        F.sum("covered_us").alias("covered_us"), count("*").alias("taxi_count")
    )


def count_taxis_by_last_status(
    pings: DataFrame, ttl_minutes: int = 10, stale_after_us: int = MINUTE_US
) -> DataFrame:
    """Count taxis by their last known status at each minute boundary ``as_of``.

    A ping is valid from its arrival until a later one arrives, and for less than ``ttl_minutes``.
    Only a taxi's latest ping before each boundary can affect the result, so the rest are dropped first;
    this limits the window input to at most one row per taxi and minute.
    """
    latest_ping = F.max(struct(*ARRIVAL_ORDER, "status")).alias("known")
    latest_per_minute = (
        deduplicate_pings(pings)
        .groupBy("taxi", ceil_time("received_at").alias("known_from"))
        .agg(latest_ping)
    )

    superseded_at = lead("known_from").over(
        Window.partitionBy("taxi").orderBy("known_from")
    )
    expires_at = add_micros("known_from", ttl_minutes * MINUTE_US)
    intervals = latest_per_minute.withColumn(
        "known_until", add_micros(least(superseded_at, expires_at), -MINUTE_US)
    )
    snapshots = intervals.select(
        explode(time_sequence("known_from", "known_until")).alias("as_of"), "known.*"
    )
    return snapshots.groupBy("as_of", "status").agg(
        count("*").alias("taxi_count"),
        count_if(micros_between("received_at", "as_of") > stale_after_us).alias(
            "stale_count"
        ),
    )


def compute_accessible_supply(
    pings: DataFrame, taxis: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Count active and free registered taxis per arrival minute, along with the accessible subset of each."""
    vehicle_flags = vehicles.groupBy("id").agg(
        bool_or("special_need_vehicle").alias("special_need_vehicle")
    )
    grouped_by_taxi = join_vehicles(taxis, vehicle_flags).groupBy(
        col("id").alias("taxi")
    )
    taxi_flags = grouped_by_taxi.agg(
        bool_or("special_need_vehicle").alias("accessible")
    )

    was_free = bool_or(col("status").eqNullSafe("free")).alias("free")
    taxi_minutes = (
        deduplicate_pings(pings)
        .groupBy("taxi", floor_time("received_at").alias("minute_start"))
        .agg(was_free)
    )
    supply = (
        taxi_minutes.join(taxi_flags, "taxi")
        .groupBy("minute_start")
        .agg(
            count("*").alias("active_taxis"),
            count_if("free").alias("free_taxis"),
            count_if("accessible").alias("accessible_taxis"),
            count_if(col("accessible") & col("free")).alias("accessible_free_taxis"),
        )
    )
    return supply.withColumn(
        "accessible_free_share", try_divide("accessible_free_taxis", "free_taxis")
    )
