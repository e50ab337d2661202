"""Entry points that run the estimates and models on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabpulse.models import devices, forecast, ping_models, sketches, tracks
from cabpulse.slots import Instant
from cabpulse.sources.store import create_run_store
from cabpulse.sources.tables import read_table

LAST_TRAINING_SLOT = "2024-03-01T00:00:00"
FORECAST_CUTOFF = "2024-02-28T22:00:00"


def approx_active_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct taxis per operator, by day and overall, from stored daily sketches."""
    daily_sketches = sketches.taxi_sketches(read_table(spark, data_dir, "table_taxi"))
    return sketches.active_taxis(
        create_run_store(spark, "sketches").replace("taxi-sketches", daily_sketches)
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's approximate p50, p90 and p99 gap between pings."""
    return sketches.compute_gap_quantiles(read_table(spark, data_dir, "pings"))


def approx_flooding_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxi IDs that account for at least one percent of an operator's pings."""
    return sketches.find_flooding_taxis(read_table(spark, data_dir, "pings"))


def dropout_risk_model(
    spark: SparkSession, data_dir: str, last_training_slot: Instant = LAST_TRAINING_SLOT
) -> DataFrame:
    """Predict the risk that each ping after the training period is followed by a connection loss."""
    return ping_models.dropout_risk(
        read_table(spark, data_dir, "pings"), last_training_slot
    )


def impute_missing_occupancy(
    spark: SparkSession, data_dir: str, last_training_slot: Instant = LAST_TRAINING_SLOT
) -> DataFrame:
    """Predict the occupancy probability for pings with no status and for pings after the training period."""
    return ping_models.occupancy_probability(
        read_table(spark, data_dir, "pings"), last_training_slot
    )


def forecast_hourly_volume(
    spark: SparkSession, data_dir: str, cutoff: Instant = FORECAST_CUTOFF
) -> DataFrame:
    """Return each operator's forecast and actual ping volume for the 24 hours starting at ``cutoff``."""
    return forecast.forecast_volume(read_table(spark, data_dir, "table_taxi"), cutoff)


def reporting_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group taxis into four clusters by their shares of slow gaps, late pings and resends."""
    return devices.cluster_profiles(
        devices.build_reporting_profiles(read_table(spark, data_dir, "pings"))
    )


def faulty_device_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all taxis for inspection by how anomalous their reporting is."""
    return devices.compute_fault_scores(read_table(spark, data_dir, "pings"))


def split_shared_id_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each report to the track of the device that sent it and compute its gap within that track."""
    return tracks.split_tracks(read_table(spark, data_dir, "pings"))
