"""Validate, deduplicate and order pings.

A ping has two timestamps: ``timestamp_utc`` from the device and ``received_at`` from the server. ``seq``
breaks ties in arrival order and may be of any orderable type. Devices resend reports, so pings are
deduplicated on taxi and device time, keeping the earliest arrival.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cabpulse.functions.times import SECOND_US, time_bucket_index, micros_between
from cabpulse.operators.ranking import first_per_group
from cabpulse.operators.skew import aggregate_per_key
from cabpulse.operators.timeline import Timeline

# The timestamp comes first because Spark sorts much faster when the leading column has high cardinality.
REPORT_KEY = ("timestamp_utc", "taxi")
ARRIVAL_ORDER = ("received_at", "seq")
DEVICE_ORDER = ("timestamp_utc",)

# A taxi that sends no pings for longer than this is considered disconnected.
CONNECTION_TIMEOUT_US = 300 * SECOND_US

# A device clock that is ahead by no more than this is considered accurate.
CLOCK_TOLERANCE_US = 2 * SECOND_US


def is_usable() -> Column:
    """Return whether a ping has a taxi id and both timestamps."""
    return (
        col("taxi").isNotNull()
        & col("timestamp_utc").isNotNull()
        & col("received_at").isNotNull()
    )


def delay_us() -> Column:
    """Return arrival time minus device time, which is the delivery latency plus the device's clock skew."""
    return micros_between("timestamp_utc", "received_at")


def filter_usable_pings(pings: DataFrame) -> DataFrame:
    """Drop pings with a null taxi id or timestamp."""
    return pings.where(is_usable())


def first_arrivals(pings: DataFrame) -> DataFrame:
    """Keep the earliest arrival of each report, even if later duplicates differ in status or operator."""
    return first_per_group(pings, REPORT_KEY, ARRIVAL_ORDER)


def deduplicate_pings(pings: DataFrame) -> DataFrame:
    """Return the usable pings without duplicates. A taxi's pings end up in one partition unless it is a hot key."""
    return aggregate_per_key(filter_usable_pings(pings), ["taxi"], first_arrivals)


def build_ping_timeline(
    pings: DataFrame, order_by: Sequence[str], *extra_columns: str
) -> Timeline:
    """Return each taxi's deduplicated pings sorted by ``order_by``, with both timestamps, ``seq`` and ``extra_columns``.

    For taxis that are not hot keys, deduplication and ordering share one shuffle.
    """
    usable = filter_usable_pings(pings).select(
        *REPORT_KEY, *ARRIVAL_ORDER, *extra_columns
    )
    return Timeline.of(usable, ["taxi"], order_by).transform(first_arrivals)


def compute_activity_spans(pings: DataFrame, key: str, max_gap_us: int) -> DataFrame:
    """Aggregate each key's arrival times into activity spans from ``heard_from`` to ``heard_until``.

    A span covers the arrivals in one time bucket of ``max_gap_us``, so every longer gap lies between two
    spans. The spans are partially aggregated before the shuffle, and their number per key is bounded by the
    time range rather than the ping volume, so a plain window over them is safe even for the hottest key.
    """
    arrivals = pings.dropna(subset=[key, "received_at"])
    buckets = arrivals.groupBy(
        key, time_bucket_index("received_at", max_gap_us).alias("bucket")
    )
    spans = buckets.agg(
        F.min("received_at").alias("heard_from"),
        F.max("received_at").alias("heard_until"),
    )
    return spans.drop("bucket")
