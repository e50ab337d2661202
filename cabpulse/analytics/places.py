"""Geospatial analytics: trips, position jumps, supply grids and waiting areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    max_by,
    shiftleft,
    struct,
    when,
)

from cabpulse.functions.geo import (
    grid_cell_index,
    hours_since_fix,
    distance_from_fix_km,
    is_position_jump,
    has_valid_location,
)
from cabpulse.functions.times import micros_between
from cabpulse.operators.components import connected_components
from cabpulse.operators.pings import (
    ARRIVAL_ORDER,
    CONNECTION_TIMEOUT_US,
    DEVICE_ORDER,
    deduplicate_pings,
    build_ping_timeline,
)
from cabpulse.operators.skew import salted_join
from cabpulse.operators.timeline import previous_row, previous_row_where
from cabpulse.session import checkpoint

# The cell itself and four of its eight neighbors; adjacency is symmetric, so the other four are redundant.
_NEIGHBOR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def occupied_trips(
    pings: DataFrame, timeout_us: int = CONNECTION_TIMEOUT_US
) -> DataFrame:
    """Sessionize consecutive occupied pings into trips, splitting on device-time gaps over ``timeout_us``.

    Trip distance is the sum of great-circle distances between pings, skipping those without a valid location.
    """
    device_time = col("timestamp_utc")
    is_within_timeout = (
        micros_between("previous.timestamp_utc", device_time) <= timeout_us
    )
    is_same_trip = is_within_timeout & (col("previous.status") == "occupied")
    trip_pings = (
        build_ping_timeline(pings, DEVICE_ORDER, "status", "lat", "lon")
        .annotate(previous=previous_row("timestamp_utc", "status"))
        .where(col("status") == "occupied")
        .with_columns(starts=~is_same_trip.eqNullSafe(True))
        .annotate(
            start=previous_row_where(col("starts"), "timestamp_utc"),
            fix=previous_row_where(has_valid_location(), "timestamp_utc", "lat", "lon"),
        )
        .rows()
        .withColumn(
            "started_at",
            when(col("starts"), device_time).otherwise(col("start.timestamp_utc")),
        )
    )
    has_segment = has_valid_location() & (col("fix.timestamp_utc") >= col("started_at"))
    segment_km = when(has_segment, distance_from_fix_km("fix")).otherwise(0.0)
    return trip_pings.groupBy("taxi", "started_at").agg(
        F.max(device_time).alias("ended_at"),
        count("*").alias("ping_count"),
        F.sum(segment_km).alias("distance_km"),
    )


def detect_position_jumps(pings: DataFrame) -> DataFrame:
    """Find consecutive positions of a taxi that imply an impossible speed (bad GPS fixes or devices sharing an id)."""
    timeline = build_ping_timeline(pings, DEVICE_ORDER, "lat", "lon").where(
        has_valid_location()
    )
    with_previous = timeline.annotate(
        previous=previous_row("seq", "timestamp_utc", "lat", "lon")
    ).rows()
    return with_previous.where(is_position_jump("previous")).select(
        "seq",
        "taxi",
        col("previous.seq").alias("previous_seq"),
        micros_between("previous.timestamp_utc", "timestamp_utc").alias("gap_us"),
        distance_from_fix_km("previous").alias("distance_km"),
        (distance_from_fix_km("previous") / hours_since_fix("previous")).alias(
            "implied_kmh"
        ),
    )


def compute_supply_grid(pings: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Count taxis per slot and grid cell, using each taxi's latest valid location in the slot."""
    latest_ping = max_by(struct("lat", "lon", "status"), struct(*ARRIVAL_ORDER)).alias(
        "last"
    )
    positions = (
        deduplicate_pings(pings)
        .where(has_valid_location())
        .groupBy("taxi", "slot")
        .agg(latest_ping)
        .select("slot", "last.*")
    )
    return positions.groupBy("slot", *_grid_cell_columns(cells_per_degree)).agg(
        count("*").alias("taxi_count"),
        count_if(col("status") == "free").alias("free_count"),
        count_if(col("status") == "occupied").alias("occupied_count"),
    )


def find_waiting_areas(
    pings: DataFrame, cells_per_degree: int = 1000, min_pings: int = 10
) -> DataFrame:
    """Cluster grid cells with at least ``min_pings`` pings from stationary free taxis into waiting areas.

    Adjacent cells, including diagonal neighbors, form one area, identified by its minimum (lat, lon) cell.
    """
    waiting_pings = deduplicate_pings(pings).where(
        (col("status") == "free") & (col("speed") == 0) & has_valid_location()
    )
    cell_counts = waiting_pings.groupBy(*_grid_cell_columns(cells_per_degree)).agg(
        count("*").alias("waiting_pings")
    )
    dense_cells = checkpoint(
        cell_counts.where(col("waiting_pings") >= min_pings).withColumn(
            "node", _cell_id(0, 0)
        )
    )

    neighbor_id = explode(array([_cell_id(*offset) for offset in _NEIGHBOR_OFFSETS]))
    candidate_edges = dense_cells.select(
        col("node").alias("source"), neighbor_id.alias("target")
    )
    edges = candidate_edges.join(
        dense_cells.select(col("node").alias("target")), "target", "left_semi"
    )

    members = checkpoint(dense_cells.join(connected_components(edges), "node"))
    min_cell = F.min(
        struct(col("cell_lat").alias("area_lat"), col("cell_lon").alias("area_lon"))
    )
    areas = members.groupBy("component").agg(
        min_cell.alias("least"), count("*").alias("area_cells")
    )
    labeled_cells = salted_join(members, areas, ["component"])
    return labeled_cells.select(
        "cell_lat", "cell_lon", "waiting_pings", "least.*", "area_cells"
    )


def _grid_cell_columns(cells_per_degree: int) -> list[Column]:
    return [
        grid_cell_index(name, cells_per_degree).alias(f"cell_{name}")
        for name in ("lat", "lon")
    ]


def _cell_id(lat_offset: int, lon_offset: int) -> Column:
    """Return the packed 64-bit id of the cell at the given offset from the row's cell."""
    return (
        shiftleft((col("cell_lat") + lat_offset).cast("long"), 32)
        + col("cell_lon")
        + lon_offset
    )
