"""Per-taxi activity reports: ping history, sessions, status spells and operator periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, struct, when

from cabpulse.functions.times import micros_between
from cabpulse.operators.gaps import credit_gaps
from cabpulse.operators.pings import (
    ARRIVAL_ORDER,
    CONNECTION_TIMEOUT_US,
    DEVICE_ORDER,
    deduplicate_pings,
    build_ping_timeline,
)
from cabpulse.operators.timeline import Timeline, next_row, previous_row
from cabpulse.slots import Instant, utc


def get_taxi_pings(pings: DataFrame, taxi: str) -> DataFrame:
    """Return all raw pings for one taxi, without validation or deduplication."""
    taxi_pings = pings.where(col("taxi") == taxi)
    return taxi_pings.select(
        "seq", "slot", "received_at", "taxi", "timestamp_utc", "status", "operator"
    )


def get_taxi_ping_gaps(
    pings: DataFrame, taxi: str, start: Instant, end: Instant
) -> DataFrame:
    """Return one taxi's deduplicated pings from ``start`` to ``end`` in device time, with credited status and gap.

    The range filter is applied last because a ping's predecessor may fall outside the range.
    """
    credited = credit_gaps(get_taxi_pings(pings, taxi))
    in_range = credited.where(col("timestamp_utc").between(utc(start), utc(end)))
    return in_range.select(
        "seq", "received_at", "timestamp_utc", "operator", "credited_status", "gap_us"
    )


def latest_reports(pings: DataFrame) -> DataFrame:
    """Return one row per taxi with its latest deduplicated ping by arrival time and by device time."""
    fields = ("seq", "timestamp_utc", "status")
    sort_keys = {"arrival": ARRIVAL_ORDER, "device": DEVICE_ORDER}
    latest_exprs = [
        max_by(struct(*fields), struct(*keys)).alias(prefix)
        for prefix, keys in sort_keys.items()
    ]
    latest = deduplicate_pings(pings).groupBy("taxi").agg(*latest_exprs)
    return latest.select(
        "taxi",
        *[
            col(prefix)[name].alias(f"{prefix}_{name}")
            for prefix in sort_keys
            for name in fields
        ],
    )


def find_status_changes(pings: DataFrame) -> DataFrame:
    """Return deduplicated pings whose status differs (null-safe) from the taxi's previous ping in arrival order."""
    ordered = (
        build_ping_timeline(pings, ARRIVAL_ORDER, "status", "operator")
        .annotate(previous=previous_row("status"))
        .rows()
    )
    previous_status = col("previous.status")
    changes = ordered.where(
        col("previous").isNotNull() & ~previous_status.eqNullSafe(col("status"))
    )
    return changes.select(
        "seq",
        "taxi",
        "received_at",
        "timestamp_utc",
        "operator",
        previous_status.alias("previous_status"),
        "status",
    )


def count_status_transitions(pings: DataFrame) -> DataFrame:
    """Count status transitions per operator in device time order, with each one's share of its ``from_status``."""
    ordered = (
        build_ping_timeline(pings, DEVICE_ORDER, "status", "operator")
        .annotate(previous=previous_row("status"))
        .rows()
    )
    transitions = ordered.select("operator", "previous.status", "status").toDF(
        "operator", "from_status", "to_status"
    )
    counts = (
        transitions.dropna()
        .groupBy(transitions.columns)
        .agg(count("*").alias("pair_count"))
    )
    from_status_total = F.sum("pair_count").over(
        Window.partitionBy("operator", "from_status")
    )
    return counts.withColumn("share", col("pair_count") / from_status_total)


def connection_sessions(
    pings: DataFrame, timeout_us: int = CONNECTION_TIMEOUT_US
) -> DataFrame:
    """Sessionize each taxi's deduplicated pings by device time, splitting on gaps longer than ``timeout_us``."""
    gap = micros_between("previous.timestamp_utc", "timestamp_utc")
    sessionized = (
        build_ping_timeline(pings, DEVICE_ORDER)
        .annotate(previous=previous_row("timestamp_utc"))
        .with_columns(inner_gap=when(gap <= timeout_us, gap))
        .number_runs("session_no", col("inner_gap").isNull())
        .rows()
    )
    return sessionized.groupBy("taxi", "session_no").agg(
        F.min("timestamp_utc").alias("started_at"),
        F.max("timestamp_utc").alias("ended_at"),
        count("*").alias("ping_count"),
        F.max("inner_gap").alias("max_gap_us"),
    )


def status_spells(pings: DataFrame) -> DataFrame:
    """Group each taxi's consecutive pings with the same status into spells, ordered by device time.

    A spell ends when the next one starts. The last spell ends at its final ping and is flagged as open.
    """
    runs = _group_consecutive_runs(
        build_ping_timeline(pings, DEVICE_ORDER, "status"),
        "status",
        clock="timestamp_utc",
    )
    ended_at = coalesce("next_start", "last_at")
    return runs.select(
        "taxi",
        col("first_at").alias("started_at"),
        ended_at.alias("ended_at"),
        "status",
        "ping_count",
        micros_between("first_at", ended_at).alias("duration_us"),
        col("next_start").isNull().alias("is_open"),
    )


def compute_operator_periods(pings: DataFrame) -> DataFrame:
    """Build each taxi's operator history (SCD Type 2) by arrival time. The current period has a null ``valid_to``."""
    timeline = build_ping_timeline(pings, ARRIVAL_ORDER, "operator").where(
        col("operator").isNotNull()
    )
    return _group_consecutive_runs(timeline, "operator", clock="received_at").select(
        "taxi",
        col("run_no").alias("period_no"),
        "operator",
        col("first_at").alias("valid_from"),
        col("next_start").alias("valid_to"),
        "ping_count",
    )


def _group_consecutive_runs(timeline: Timeline, column: str, clock: str) -> DataFrame:
    """Collapse consecutive pings with the same ``column`` value into one row per run (gaps and islands).

    The timestamp column named by ``clock`` supplies each run's first and last time and the next run's start.
    """

    def is_run_boundary(neighbour: str) -> Column:
        return col(neighbour).isNull() | ~col(neighbour)[column].eqNullSafe(col(column))

    with_neighbours = timeline.annotate(
        previous=previous_row(column), following=next_row(column, clock)
    )
    with_run_no = with_neighbours.number_runs(
        "run_no", is_run_boundary("previous")
    ).rows()
    return with_run_no.groupBy("taxi", "run_no", column).agg(
        F.min(clock).alias("first_at"),
        F.max(clock).alias("last_at"),
        F.max(when(is_run_boundary("following"), col("following")[clock])).alias(
            "next_start"
        ),
        count("*").alias("ping_count"),
    )
