"""Derived tables and file exports for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    when,
)

from cabpulse.functions.durations import duration_text
from cabpulse.functions.times import (
    SECOND_US,
    micros_between,
    truncating_divide,
    add_micros,
)
from cabpulse.operators.gaps import credit_gaps
from cabpulse.operators.pings import filter_usable_pings
from cabpulse.session import get_shuffle_partitions
from cabpulse.slots import Instant, utc
from cabpulse.sources.csv_files import read_csv, write_csv
from cabpulse.sources.store import Store

PING_GAPS_TABLE = "ping-gaps"
PRESENCE_SCHEMA = "taxi string, timestamp_utc timestamp, signal int"


def stage_gaps(pings_df: DataFrame, store: Store) -> DataFrame:
    """Overwrite the staging table of deduplicated pings with their credited status and gap, and read it back."""
    columns = [
        "seq",
        "slot",
        "taxi",
        "received_at",
        "timestamp_utc",
        "status",
        "operator",
        "credited_status",
        "gap_us",
    ]
    return store.replace(
        PING_GAPS_TABLE,
        credit_gaps(pings_df).select(
            *columns, duration_text("gap_us").alias("gap_text")
        ),
    )


def build_presence_signal(
    pings_df: DataFrame, start: Instant, seconds: int
) -> DataFrame:
    """Return one row per taxi and second from ``start``, with ``signal`` 1 if a ping has exactly that device time.

    Every taxi with a usable ping gets the full time grid. Its matching offsets (at most ``seconds``) are
    aggregated first, so only one row per taxi is shuffled and the grid is exploded afterwards.
    """
    if seconds < 1:
        raise ValueError(f"The grid needs at least one second, not {seconds}.")
    start_ts = lit(utc(start))
    offset_us = micros_between(start_ts, "timestamp_utc")
    is_on_grid = offset_us.between(0, (seconds - 1) * SECOND_US) & (
        offset_us % SECOND_US == 0
    )
    ping_seconds = collect_set(
        when(is_on_grid, truncating_divide(offset_us, SECOND_US))
    ).alias("hits")
    taxis_df = filter_usable_pings(pings_df).groupBy("taxi").agg(ping_seconds)

    # Spark would otherwise coalesce these rows into a few partitions, since it cannot anticipate the explode.
    repartitioned_df = taxis_df.repartition(
        get_shuffle_partitions(pings_df.sparkSession)
    )
    second = explode(sequence(lit(0).cast("long"), lit(seconds - 1)))
    return repartitioned_df.withColumn("second", second).select(
        "taxi",
        add_micros(start_ts, col("second") * SECOND_US).alias("timestamp_utc"),
        when(array_contains("hits", col("second")), 1).alias("signal"),
    )


def export_presence(
    pings_df: DataFrame, output_path: str, start: Instant, seconds: int
) -> DataFrame:
    """Write the output of ``build_presence_signal`` as CSV to a new directory and read it back."""
    write_csv(build_presence_signal(pings_df, start, seconds), output_path)
    # Taxi ids are never null here, so a null read from the CSV was written as an empty string.
    return read_csv(pings_df.sparkSession, output_path, PRESENCE_SCHEMA).fillna(
        "", ["taxi"]
    )
