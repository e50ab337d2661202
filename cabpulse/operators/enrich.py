"""Enrich pings with vehicle and permit data.

The registry tables grow with the fleet, so none of them is given a broadcast hint. They are joined to each
other first, so that the much larger ping table is joined only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from cabpulse.operators.skew import find_hot_keys, salted_join
from cabpulse.session import materialize_lookup
from cabpulse.sources.registry import Registers


def join_vehicles(taxis: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Join taxis to their vehicles and add ``special_need_vehicle``, treating null as false."""
    is_accessible = coalesce("special_need_vehicle", lit(False)).alias(
        "special_need_vehicle"
    )
    return salted_join(
        taxis,
        vehicles.select(col("id").alias("vehicle_id"), is_accessible),
        ["vehicle_id"],
    )


def build_taxi_attributes(registers: Registers) -> DataFrame:
    """Inner-join taxis, vehicles and permits, returning ``taxi``, the accessibility flag and the permit sticker."""
    permits = registers.ads.withColumnRenamed("id", "ads_id")
    joined = join_vehicles(registers.taxis, registers.vehicles)
    joined = salted_join(joined, permits, find_hot_keys(registers.taxis, ["ads_id"]))
    return joined.select(
        col("id").alias("taxi"), "special_need_vehicle", "vdm_vignette"
    )


def enrich(pings: DataFrame, registers: Registers) -> DataFrame:
    """Add the accessibility flag and permit sticker. Unmatched pings are dropped; duplicate ids fan out rows."""
    joined = salted_join(
        pings, materialize_lookup(build_taxi_attributes(registers)), ["taxi"]
    )
    return joined.select(*pings.columns, "special_need_vehicle", "vdm_vignette")


def get_taxi_stickers(
    taxis: DataFrame, ads: DataFrame, vehicles: DataFrame | None = None
) -> DataFrame:
    """Return each taxi's distinct permit stickers. If ``vehicles`` is given, use only rows with a matching vehicle."""
    eligible_taxis = taxis
    if vehicles is not None:
        vehicle_ids = vehicles.select(col("id").alias("vehicle_id")).distinct()
        eligible_taxis = salted_join(taxis, vehicle_ids, ["vehicle_id"], "left_semi")
    stickers = ads.select(col("id").alias("ads_id"), "vdm_vignette").dropna().distinct()
    joined = salted_join(eligible_taxis, stickers, find_hot_keys(taxis, ["ads_id"]))
    return joined.select(col("id").alias("taxi"), "vdm_vignette").distinct()
