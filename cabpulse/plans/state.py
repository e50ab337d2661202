"""Create, prune, snapshot and restore the state carried between loads."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
    xxhash64,
)

from cabpulse.operators.gaps import minute_rollup
from cabpulse.plans.warehouse import LOADED_COLUMNS, STATE, Warehouse
from cabpulse.schemas import STATE_COLUMNS
from cabpulse.session import checkpoint
from cabpulse.slots import in_slots, collect_slots
from cabpulse.sources.positions import CORE_FIELDS, reports_to_pings, flatten_positions
from cabpulse.sources.snapshots import (
    decode_snapshots,
    encode_snapshots,
    unreadable_snapshots,
)
from cabpulse.sources.store import Commit, Store

SNAPSHOTS = "snapshots"
UNREADABLE_SNAPSHOTS = "unreadable-snapshots"

log = logging.getLogger(__name__)


def get_latest_state_rows(state: DataFrame) -> DataFrame:
    """Return the latest state row for each taxi, ordered by time, operator and status.

    ``removed_count`` is the number of other rows the taxi had.
    """
    latest_row = F.max(struct("timestamp_utc", "operator", "status")).alias("newest")
    per_taxi = state.groupBy("taxi").agg(
        latest_row, (count("*") - 1).alias("removed_count")
    )
    return per_taxi.select(
        "taxi",
        "newest.timestamp_utc",
        "newest.status",
        "newest.operator",
        "removed_count",
    )


def prune_state(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the stored state to one row per taxi, and return those rows with their ``removed_count``.

    Operator changes and pings without an operator leave stale rows that no load ever removes.
    """
    latest_rows = checkpoint(get_latest_state_rows(warehouse.state()))
    warehouse.store.replace(STATE, latest_rows.select(STATE_COLUMNS))
    return latest_rows


def get_latest_by_device_time(reports: DataFrame) -> DataFrame:
    """Return each taxi's report with the latest device time, as a state row.

    If several statuses share that time, the one whose first occurrence has the highest ``seq`` is chosen.
    A repeated status is treated as a resend and affects neither the tie-break nor the operator.
    """
    valid_reports = reports.dropna(subset=["taxi", "timestamp_utc"])
    deduplicated = valid_reports.groupBy("taxi", "timestamp_utc", "status").agg(
        F.min(struct("seq", "operator")).alias("first")
    )
    latest = deduplicated.groupBy("taxi").agg(
        F.max(struct("timestamp_utc", "first", "status")).alias("latest")
    )
    return latest.select(
        "taxi", "latest.timestamp_utc", "latest.status", "latest.first.operator"
    )


def save_snapshot(state: DataFrame, store: Store, prefix_length: int = 1) -> DataFrame:
    """Append a state with one row per taxi to the ``snapshots`` table, and return the stored documents.

    Earlier snapshots are retained. Taxis are grouped into documents by the first ``prefix_length``
    characters of their id.
    """
    generation = store.version + 1
    with store.commit() as commit:
        write_snapshot(commit, state, generation, prefix_length)
    return store.read(SNAPSHOTS, [str(generation)]).drop("generation", "snapshot_id")


def write_snapshot(
    commit: Commit, state: DataFrame, generation: int, prefix_length: int = 1
) -> None:
    """Add a snapshot to a commit. Each document gets a ``snapshot_id``, and all share the increasing ``generation``."""
    id_columns = {
        "generation": lit(generation),
        "snapshot_id": xxhash64(lit(generation), "donnees"),
    }
    commit.append(
        SNAPSHOTS,
        encode_snapshots(state, prefix_length).withColumns(id_columns),
        str(generation),
    )


def bootstrap_from_dumps(
    dumps: DataFrame,
    store: Store,
    slots: Sequence[datetime] | None = None,
    prefix_length: int = 1,
) -> DataFrame:
    """Build the initial state from raw dumps (by default the earliest), save it and return the decoded snapshot."""
    slots = collect_slots(dumps)[:1] if slots is None else slots
    reports = reports_to_pings(
        flatten_positions(dumps.where(in_slots(slots)), CORE_FIELDS)
    )
    documents = save_snapshot(get_latest_by_device_time(reports), store, prefix_length)
    return decode_snapshots(documents).select("taxi", "timestamp_utc", "status")


def bootstrap_and_roll_up(
    dumps: DataFrame, store: Store, prefix_length: int = 1
) -> DataFrame:
    """Bootstrap the state from the earliest dump and return the facts for the next one."""
    slots = collect_slots(dumps)
    state = bootstrap_from_dumps(dumps, store, slots[:1], prefix_length).withColumn(
        "operator", lit(None).cast("string")
    )
    reports = reports_to_pings(
        flatten_positions(dumps.where(in_slots(slots[1:2])), CORE_FIELDS)
    )
    return minute_rollup(checkpoint(reports.select(LOADED_COLUMNS)), state)


def read_snapshots(snapshots: DataFrame, store: Store) -> DataFrame:
    """Decode snapshots, writing unreadable ones to a table in ``store`` and logging their count."""
    unreadable_count = store.replace(
        UNREADABLE_SNAPSHOTS, unreadable_snapshots(snapshots)
    ).count()
    if unreadable_count:
        log.warning(
            "%d snapshots are unreadable; see %s.",
            unreadable_count,
            store.folder.location(UNREADABLE_SNAPSHOTS),
        )
    return decode_snapshots(snapshots)


def reconcile_snapshots(snapshots: DataFrame, state: DataFrame) -> DataFrame:
    """Compare each taxi's latest report time in the state with that in the snapshots.

    The ``verdict`` is ``state_only``, ``snapshot_only``, ``state_newer``, ``snapshot_newer`` or ``same_time``.
    """
    snapshot_rows = decode_snapshots(snapshots).dropna(subset=["taxi", "timestamp_utc"])
    snapshot_summary = snapshot_rows.groupBy("taxi").agg(
        F.max("timestamp_utc").alias("snapshot_time"),
        count_distinct("snapshot_id").alias("snapshot_count"),
    )
    state_summary = state.groupBy("taxi").agg(
        F.max("timestamp_utc").alias("state_time")
    )
    snapshot_time = col("snapshot_time")
    state_time = col("state_time")
    verdict = (
        when(snapshot_time.isNull(), "state_only")
        .when(state_time.isNull(), "snapshot_only")
        .when(state_time > snapshot_time, "state_newer")
        .when(state_time < snapshot_time, "snapshot_newer")
        .otherwise("same_time")
    )
    joined = snapshot_summary.join(state_summary, "taxi", "full").fillna(
        0, ["snapshot_count"]
    )
    return joined.select(
        "taxi", snapshot_time, state_time, "snapshot_count", verdict.alias("verdict")
    )


def restore_state(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Backfill the stored state from snapshots and return the updated state.

    A taxi's latest snapshot row is added if the state has no row at least as recent. Snapshots do not record
    operators, so its operator is null. Existing rows are unchanged, and the restore is idempotent.
    """
    state = warehouse.state()
    snapshot_rows = decode_snapshots(snapshots).dropna(subset=["taxi", "timestamp_utc"])
    candidates = get_latest_state_rows(
        snapshot_rows.withColumn("operator", lit(None).cast("string"))
    )
    latest_state_times = state.groupBy("taxi").agg(
        F.max("timestamp_utc").alias("known_until")
    )
    is_newer = col("known_until").isNull() | (col("timestamp_utc") > col("known_until"))
    restored = (
        candidates.join(latest_state_times, "taxi", "left")
        .where(is_newer)
        .select(STATE_COLUMNS)
    )
    return warehouse.store.replace(STATE, state.unionByName(restored))
