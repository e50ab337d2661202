"""Entry points that run the batch jobs on the tables in a data directory.

The data directory is never modified. Each run writes to a new location in the session's shared directory and
returns the data it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabpulse.operators import gaps
from cabpulse.operators.replay import replay_slots
from cabpulse.operators.upsert import upsert
from cabpulse.plans import exports, registers, startup, state
from cabpulse.schemas import STATE_KEY
from cabpulse.session import new_run_folder
from cabpulse.slots import Instant, collect_slots
from cabpulse.sources import positions
from cabpulse.sources.database import (
    FACT_TABLE,
    STATE_TABLE,
    FleetDatabase,
    get_configured_database,
)
from cabpulse.sources.registry import Registers
from cabpulse.sources.store import create_run_store
from cabpulse.sources.tables import read_table, read_tables, table_path


def minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ping counts and gap statistics per taxi, minute, status and operator in one pass over the archive."""
    return gaps.minute_rollup(*read_tables(spark, data_dir, "pings", "last_connexions"))


def flatten_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw dumps into one typed row per report."""
    return positions.flatten_positions(read_table(spark, data_dir, "position_dumps"))


def refresh_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the three dimension tables from the raw dumps and return all their records."""
    dumps_df = read_table(spark, data_dir, "registry_dumps")
    return registers.refresh_registers(
        dumps_df, create_run_store(spark, "registers")
    ).stacked()


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxis, vehicles and permits that a refresh would add, remove or change."""
    return registers.find_pending_changes(
        read_table(spark, data_dir, "registry_dumps"), Registers.read(spark, data_dir)
    )


def bootstrap_state(
    spark: SparkSession, data_dir: str, prefix_length: int = 1
) -> DataFrame:
    """Build the initial state from the earliest dump, save it as a snapshot and read it back."""
    dumps_df = read_table(spark, data_dir, "position_dumps")
    return state.bootstrap_from_dumps(
        dumps_df, create_run_store(spark, "snapshots"), prefix_length=prefix_length
    )


def bootstrap_then_rollup(
    spark: SparkSession, data_dir: str, prefix_length: int = 1
) -> DataFrame:
    """Compute the facts of the second dump using a state bootstrapped from the first."""
    dumps_df = read_table(spark, data_dir, "position_dumps")
    return state.bootstrap_and_roll_up(
        dumps_df, create_run_store(spark, "snapshots"), prefix_length
    )


def write_state_snapshots(
    spark: SparkSession, data_dir: str, prefix_length: int = 1
) -> DataFrame:
    """Save each taxi's latest state row to a snapshot and return its JSON documents."""
    latest_df = state.get_latest_state_rows(
        read_table(spark, data_dir, "last_connexions")
    )
    return state.save_snapshot(
        latest_df, create_run_store(spark, "snapshots"), prefix_length
    )


def read_state_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all parseable snapshots."""
    return state.read_snapshots(
        read_table(spark, data_dir, "last_test"), create_run_store(spark, "snapshots")
    )


def reconcile_state_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each taxi whether the state or the snapshots are more recent."""
    return state.reconcile_snapshots(
        *read_tables(spark, data_dir, "last_test", "last_connexions")
    )


def stage_ping_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table of deduplicated pings with their credited status and gap."""
    return exports.stage_gaps(
        read_table(spark, data_dir, "pings"), create_run_store(spark, "staging")
    )


def presence_signal_export(
    spark: SparkSession,
    data_dir: str,
    start: Instant = "2024-02-29T22:00:00",
    seconds: int = 180,
) -> DataFrame:
    """Export each taxi's per-second presence time series to CSV and read it back."""
    return exports.export_presence(
        read_table(spark, data_dir, "pings"),
        new_run_folder(spark, "presence"),
        start,
        seconds,
    )


def _get_seeded_database(spark: SparkSession, data_dir: str) -> FleetDatabase:
    """Return the configured database, seeding it with the data directory's state unless an earlier run did."""
    database = get_configured_database(spark)
    database.create_tables()
    database.append(
        "opening-state", STATE_TABLE, read_table(spark, data_dir, "last_connexions")
    )
    return database
