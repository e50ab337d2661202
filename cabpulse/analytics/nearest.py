"""Nearest-neighbor search for the closest free accessible taxi at each pickup."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, min_by, rint, sequence, struct

from cabpulse.functions.geo import (
    EARTH_RADIUS_KM,
    cube_indexes,
    nearby_cube_indexes,
    distance_km,
    has_valid_location,
    to_cartesian,
)
from cabpulse.functions.times import MINUTE_US, SECOND_US, time_bucket_index, add_micros
from cabpulse.operators.enrich import join_vehicles
from cabpulse.operators.pings import ARRIVAL_ORDER, DEVICE_ORDER, build_ping_timeline
from cabpulse.operators.skew import find_hot_keys, salted_join
from cabpulse.operators.timeline import next_row, previous_row
from cabpulse.session import checkpoint, materialize_lookup

# Search radii, tried in order. The last is half the Earth's circumference, so it covers every location.
SEARCH_RADII_KM = (0.1, 0.5, 2.5, 15.0, math.pi * EARTH_RADIUS_KM)
BUCKET_US = 15 * SECOND_US

# Each offer joins to every nearby pickup, so this fan-out needs a much lower hot-key threshold than usual.
OFFERS_PER_TASK = 1_000

_CUBE_COLUMNS = ("cube_x", "cube_y", "cube_z")


def find_nearest_accessible_taxi(
    pings: DataFrame, taxis: DataFrame, vehicles: DataFrame, ttl_us: int = MINUTE_US
) -> DataFrame:
    """Find the closest other free accessible taxi for each pickup, as ``nearest_taxi`` and ``distance_km``.

    A pickup is an occupied ping with a valid location that follows a free or booked ping in device time. Other
    taxis are evaluated as of their latest ping, provided it arrived at most ``ttl_us`` before the pickup. There is
    no distance limit; both columns are null only if no eligible taxi was free anywhere.

    Pickups are joined only to offers in the same time bucket and in nearby spatial cubes. Unmatched pickups
    are retried with a larger radius, so the search finishes at a smaller radius for a denser fleet.
    """
    pickups, offers = _build_pickups_and_offers(pings, taxis, vehicles, ttl_us)
    matched_dfs = []
    for radius_km in SEARCH_RADII_KM:
        with_nearest = checkpoint(
            pickups.join(
                _find_nearest_within_radius(pickups, offers, radius_km), "seq", "left"
            )
        )
        unmatched = with_nearest.where(col("nearest").isNull())
        matched_dfs.append(with_nearest.where(col("nearest").isNotNull()))
        pickups = unmatched.drop("nearest")
        if pickups.isEmpty():
            break
    return reduce(DataFrame.union, matched_dfs, unmatched).select(
        "seq", "taxi", "received_at", "nearest.*"
    )


def _build_pickups_and_offers(
    pings: DataFrame, taxis: DataFrame, vehicles: DataFrame, ttl_us: int
) -> tuple[DataFrame, DataFrame]:
    """Return pickups and offers (availability intervals of free accessible taxis, exploded by time bucket)."""
    status = col("status")
    is_pickup = (status == "occupied") & col("previous.status").isin("free", "booked")
    valid_until = least(
        add_micros("received_at", ttl_us), add_micros("following.received_at", -1)
    ).alias("until")
    events = materialize_lookup(
        build_ping_timeline(pings, DEVICE_ORDER, "status", "lat", "lon")
        .annotate(previous=previous_row("status"))
        .ordered_by(ARRIVAL_ORDER)
        .annotate(following=next_row("received_at"))
        .where(has_valid_location() & (is_pickup | (status == "free")))
        .rows()
        .select("seq", "taxi", "received_at", "lat", "lon", "status", valid_until)
    )
    accessible_vehicles = vehicles.where("special_need_vehicle").distinct()
    accessible_taxis = materialize_lookup(
        join_vehicles(taxis, accessible_vehicles)
        .select(col("id").alias("taxi"))
        .distinct()
    )
    free_pings = salted_join(
        events.where(status == "free"), accessible_taxis, ["taxi"], "left_semi"
    )
    buckets = sequence(
        time_bucket_index("received_at", BUCKET_US),
        time_bucket_index("until", BUCKET_US),
    )
    offer = struct("taxi", "received_at", "until", "lat", "lon").alias("offer")
    offers = checkpoint(free_pings.select(explode(buckets).alias("bucket"), offer))
    return events.where(status == "occupied").drop("status", "until"), offers


def _find_nearest_within_radius(
    pickups: DataFrame, offers: DataFrame, radius_km: float
) -> DataFrame:
    """Return the ``nearest`` offer for each pickup with one within the radius, breaking ties by lowest taxi id."""
    indexed_offers = offers.withColumns(
        dict(
            zip(
                _CUBE_COLUMNS,
                cube_indexes(to_cartesian("offer.lat", "offer.lon"), 2 * radius_km),
            )
        )
    )
    probes = pickups.withColumn("bucket", time_bucket_index("received_at", BUCKET_US))
    for axis, indexes in zip(
        _CUBE_COLUMNS, nearby_cube_indexes(to_cartesian(), radius_km, 2 * radius_km)
    ):
        probes = probes.withColumn(axis, explode(indexes))

    joined = salted_join(
        indexed_offers,
        probes,
        find_hot_keys(indexed_offers, ["bucket", *_CUBE_COLUMNS], OFFERS_PER_TASK),
    )
    distance = distance_km("lat", "lon", "offer.lat", "offer.lon")
    is_available = col("received_at").between(
        col("offer.received_at"), col("offer.until")
    )
    candidates = joined.where(
        is_available & (col("taxi") != col("offer.taxi")) & (distance <= radius_km)
    )
    nearest = struct(
        col("offer.taxi").alias("nearest_taxi"), distance.alias("distance_km")
    )
    distance_um = rint(distance * 1e9)
    return candidates.groupBy("seq").agg(
        min_by(nearest, struct(distance_um, "offer.taxi")).alias("nearest")
    )
