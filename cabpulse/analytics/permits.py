"""Permit usage: dwell time per sticker and status, and taxis that share a permit or a vehicle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    struct,
    substr,
    when,
)

from cabpulse.functions.times import SECOND_US, time_bucket_index, micros_between
from cabpulse.operators.components import connected_components
from cabpulse.operators.enrich import build_taxi_attributes, get_taxi_stickers
from cabpulse.operators.pings import CONNECTION_TIMEOUT_US, compute_activity_spans
from cabpulse.operators.skew import (
    find_hot_keys,
    find_hot_keys_from_counts,
    salted_join,
)
from cabpulse.operators.timeline import Timeline, previous_row
from cabpulse.session import checkpoint, materialize_lookup
from cabpulse.sources.positions import CORE_FIELDS, reports_to_pings, flatten_positions
from cabpulse.sources.registry import Registers, validate_registry

# The self-join on a permit's intervals can be quadratic, so it needs a much lower hot-key threshold than usual.
INTERVALS_PER_TASK = 500


def compute_report_dwell_times(
    position_dumps: DataFrame, registry_dumps: DataFrame
) -> DataFrame:
    """Enrich every raw report that has a taxi id and a device time, directly from the position and registry dumps.

    ``delta`` is the number of seconds since the sticker's previous report from any taxi. It is null if the
    status changed, or if the sticker or status is missing.
    """
    columns = ["taxi", "operator", "timestamp_utc", "status"]
    reports = reports_to_pings(flatten_positions(position_dumps, CORE_FIELDS)).dropna(
        subset=["taxi", "timestamp_utc"]
    )
    registers = Registers.from_records(
        checkpoint(validate_registry(registry_dumps).drop("raw"))
    )
    order_cols = ["timestamp_utc", "seq", "special_need_vehicle"]
    with_dwell = _add_dwell_time(
        materialize_lookup(reports.select("seq", *columns)),
        build_taxi_attributes(registers),
        order_cols,
    )
    return with_dwell.select(
        *columns,
        "special_need_vehicle",
        "vdm_vignette",
        (col("dwell_us") / SECOND_US).alias("delta"),
    )


def compute_dwell_totals(pings: DataFrame, registers: Registers) -> DataFrame:
    """Aggregate ping count, distinct taxi count and total dwell time per sticker and status."""
    valid_pings = pings.dropna(subset=["taxi", "timestamp_utc"]).select(
        "seq", "taxi", "timestamp_utc", "status"
    )
    stickers = get_taxi_stickers(registers.taxis, registers.ads, registers.vehicles)
    with_dwell = _add_dwell_time(
        valid_pings, stickers, ["timestamp_utc", "seq"]
    ).dropna(subset=["status"])
    return with_dwell.groupBy("vdm_vignette", "status").agg(
        count("*").alias("ping_count"),
        count_distinct("taxi").alias("taxi_count"),
        coalesce(F.sum("dwell_us"), lit(0)).alias("dwell_us"),
    )


def compute_online_intervals(
    pings: DataFrame, timeout_us: int = CONNECTION_TIMEOUT_US
) -> DataFrame:
    """Sessionize each taxi's pings by arrival gaps over ``timeout_us``, dropping zero-length intervals."""
    taxi_window = Window.partitionBy("taxi").orderBy("heard_from")
    gap_us = micros_between(lag("heard_until").over(taxi_window), "heard_from")
    return (
        compute_activity_spans(pings, "taxi", timeout_us)
        .withColumn("breaks", gap_us > timeout_us)
        .withColumn("stretch", count_if("breaks").over(taxi_window))
        .groupBy("taxi", "stretch")
        .agg(
            F.min("heard_from").alias("online_from"),
            F.max("heard_until").alias("online_until"),
        )
        .where(col("online_from") < col("online_until"))
        .drop("stretch")
    )


def find_permit_overlaps(
    pings: DataFrame, taxis: DataFrame, timeout_us: int = CONNECTION_TIMEOUT_US
) -> DataFrame:
    """Find taxi pairs online simultaneously under one permit, with their total overlap and its earliest start.

    A bucketed range join avoids cross joining a permit's taxis. Two intervals overlap if one starts within the
    other, so each start is joined only to the intervals active in its time bucket, and each overlap is found once.
    """
    taxi_permits = taxis.select(col("id").alias("taxi"), "ads_id").dropna()
    online_intervals = compute_online_intervals(pings, timeout_us)
    permit_intervals = checkpoint(
        salted_join(
            taxi_permits.distinct(),
            online_intervals,
            find_hot_keys(taxi_permits, ["taxi"]),
        )
    )

    interval = struct("online_from", "taxi", "online_until")
    start_bucket = time_bucket_index("online_from", timeout_us)
    end_bucket = time_bucket_index("online_until", timeout_us)
    starts = permit_intervals.select(
        "ads_id", start_bucket.alias("bucket"), interval.alias("later")
    )
    active = permit_intervals.select(
        "ads_id",
        explode(sequence(start_bucket, end_bucket)).alias("bucket"),
        interval.alias("earlier"),
    )
    joined = salted_join(
        active, starts, find_hot_keys(active, ["ads_id", "bucket"], INTERVALS_PER_TASK)
    )

    start = col("later.online_from")
    end = least("earlier.online_until", "later.online_until")
    taxi_cols = ("earlier.taxi", "later.taxi")
    pair_cols = [
        least(*taxi_cols).alias("taxi_a"),
        greatest(*taxi_cols).alias("taxi_b"),
    ]
    overlaps = joined.where((col("earlier") < col("later")) & (start < end))
    return overlaps.groupBy("ads_id", *pair_cols).agg(
        F.sum(micros_between(start, end)).alias("overlap_us"),
        F.min(start).alias("first_overlap_at"),
    )


def find_linked_taxi_groups(taxis: DataFrame, pings: DataFrame) -> DataFrame:
    """Group taxis into connected components linked transitively by shared vehicles or permits.

    Vehicles and permits are modeled as nodes, so one shared by n taxis adds n edges rather than an edge
    for every pair. The group id is the smallest taxi id in the component.
    """
    # Prefix node ids with their type to avoid collisions between the three registry tables.
    taxi_node, vehicle_node, permit_node = (
        concat(lit(prefix), col(name).cast("string"))
        for prefix, name in (("t", "id"), ("v", "vehicle_id"), ("p", "ads_id"))
    )
    targets = array_compact(array(coalesce(vehicle_node, taxi_node), permit_node))
    nodes = connected_components(
        taxis.select(taxi_node.alias("source"), explode(targets).alias("target"))
    )
    members = nodes.where(col("node").startswith("t")).select(
        substr("node", lit(2)).alias("taxi"), "component"
    )

    groups = (
        members.join(pings.groupBy("taxi").count(), "taxi", "left")
        .groupBy("component")
        .agg(
            F.min("taxi").alias("group_id"),
            count("*").alias("group_size"),
            coalesce(F.sum("count"), lit(0)).alias("group_pings"),
        )
    )
    return salted_join(members, groups, ["component"]).drop("component")


def _add_dwell_time(
    reports: DataFrame, stickers: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Join each taxi's ``stickers`` and add ``dwell_us``, the time since the sticker's previous report.

    ``dwell_us`` is null if the status changed. Hot stickers are derived from per-taxi counts, so the joined
    rows need no sampling or materialization. Rows without a sticker bypass the window.
    """
    stickers = materialize_lookup(stickers)
    taxi_counts = checkpoint(reports.groupBy("taxi").count())
    joined = salted_join(
        reports, stickers, find_hot_keys_from_counts(taxi_counts, ["taxi"])
    )
    has_sticker = col("vdm_vignette").isNotNull()
    hot_stickers = find_hot_keys_from_counts(
        taxi_counts.join(stickers.where(has_sticker), "taxi"), ["vdm_vignette"]
    )

    timeline = Timeline.of(joined.where(has_sticker), hot_stickers, order_cols)
    with_previous = timeline.annotate(
        previous=previous_row("timestamp_utc", "status")
    ).rows()
    is_same_status = col("status") == col("previous.status")
    dwell_us = when(
        is_same_status, micros_between("previous.timestamp_utc", "timestamp_utc")
    )
    return with_previous.withColumn("dwell_us", dwell_us).unionByName(
        joined.where(~has_sticker), allowMissingColumns=True
    )
