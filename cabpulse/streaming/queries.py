"""Run the streaming jobs over a data directory until all available input is processed.

Each run writes its tables to a new location in the session's shared directory and returns the output table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabpulse import schemas
from cabpulse.session import new_run_folder
from cabpulse.sources.feed import read_feed
from cabpulse.sources.store import Store
from cabpulse.sources.tables import read_tables, table_path
from cabpulse.streaming import loads, silences, taxis, windows

# Micro-batch size for processing a backlog in streams whose result does not depend on delivery order.
BACKLOG_BYTES = 256 << 30


def stream_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings per minute, operator and status."""
    return _run_stream_to_completion(spark, data_dir, windows.start_minute_counts).read(
        windows.MINUTE_COUNTS_TABLE
    )


def stream_operator_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's share of late pings over sliding windows."""
    return _run_stream_to_completion(
        spark, data_dir, windows.start_operator_lateness
    ).read(windows.OPERATOR_LATENESS_TABLE)


def stream_permit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity per permit sticker in ten-minute tumbling windows."""
    taxis_df, ads_df = read_tables(spark, data_dir, "taxis", "ads")
    start = partial(windows.start_permit_activity, taxis=taxis_df, ads=ads_df)
    return _run_stream_to_completion(spark, data_dir, start).read(
        windows.PERMIT_ACTIVITY_TABLE
    )


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report for each taxi."""
    return _run_stream_to_completion(spark, data_dir, taxis.start_latest_reports).read(
        taxis.LATEST_REPORTS_TABLE
    )


def stream_dedup_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, keeping the first occurrence of each report."""
    return _run_stream_to_completion(
        spark, data_dir, taxis.start_first_copies, batch_bytes=None
    ).read(taxis.DEDUPLICATED_PINGS_TABLE)


def stream_status_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total time per taxi and status."""
    return _run_stream_to_completion(
        spark, data_dir, taxis.start_status_time, batch_bytes=None
    ).read(taxis.STATUS_TIME_TABLE)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and closed alerts for taxis that sent no pings for over five minutes."""
    return silences.read_alerts(
        _run_stream_to_completion(spark, data_dir, silences.start_silence_alerts)
    )


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[DataFrame, str], StreamingQuery],
    batch_bytes: int | None = BACKLOG_BYTES,
) -> Store:
    root = new_run_folder(spark, "stream")
    start(
        read_feed(
            spark, table_path(data_dir, "pings"), schemas.PINGS_SCHEMA, batch_bytes
        ),
        root,
    ).awaitTermination()
    return Store(spark, root)
