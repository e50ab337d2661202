"""Stateful streams that maintain per-taxi or per-report state across micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from cabpulse import schemas
from cabpulse.functions.times import DAY_US, HOUR_US, floor_time, micros_between
from cabpulse.operators.gaps import CarryMode
from cabpulse.operators.pings import ARRIVAL_ORDER, REPORT_KEY, filter_usable_pings
from cabpulse.operators.ranking import first_per_group
from cabpulse.operators.replay import replay_slots
from cabpulse.session import cached
from cabpulse.sources.store import Commit, Store
from cabpulse.streaming.sink import hour_partition_label, start_table_sink, upsert_rows

LATEST_REPORTS_TABLE = "latest-reports"
DEDUPLICATED_PINGS_TABLE = "first-copies"
OUTLIER_HOURS_TABLE = "stray-hours"
STATUS_TIME_TABLE = "status-time"
CARRIED_PINGS_TABLE = "carried-pings"

_REPORT_COLUMNS = [
    "taxi",
    "timestamp_utc",
    "seq",
    "slot",
    "received_at",
    "status",
    "operator",
]
_OUTLIER_PREFIX = "stray-"


def start_latest_reports(
    pings: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per taxi with its ping count and latest ping by arrival time, regardless of delivery order."""
    latest_ping = F.max(
        struct(*ARRIVAL_ORDER, "timestamp_utc", "status", "operator")
    ).alias("last")
    per_taxi_df = (
        filter_usable_pings(pings)
        .groupBy("taxi")
        .agg(latest_ping, count("*").alias("ping_count"))
    )
    fields = ("seq", "received_at", "timestamp_utc", "status", "operator")
    latest_df = per_taxi_df.select(
        "taxi", *[f"last.{name}" for name in fields], "ping_count"
    )

    def upsert_latest_reports(
        batch_df: DataFrame, store: Store, commit: Commit
    ) -> None:
        existing_df = store.read(LATEST_REPORTS_TABLE, schema=batch_df.schema)
        commit.replace(
            LATEST_REPORTS_TABLE, upsert_rows(existing_df, batch_df, ["taxi"])
        )

    return start_table_sink(latest_df, root, upsert_latest_reports, interval, "update")


def start_first_copies(
    pings: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate reports into a table, however late duplicates arrive. Slots must arrive complete and in order.

    A watermark cannot handle unbounded lateness, so each batch is anti-joined against the output table. The
    table is partitioned by hour of device time, and only the hours present in the batch are read. Outliers with
    a timestamp more than a day from their slot are partitioned by slot hour instead, so clock skew does not
    spread small files across decades of partitions. A small index maps device hours to these outlier partitions.
    """
    is_within_tolerance = F.abs(micros_between("timestamp_utc", "slot")) <= DAY_US
    partition_expr = when(
        is_within_tolerance, hour_partition_label("timestamp_utc")
    ).otherwise(concat(lit(_OUTLIER_PREFIX), hour_partition_label("slot")))
    device_hour = floor_time("timestamp_utc", HOUR_US).alias("hour")

    def append_new_reports(batch_df: DataFrame, store: Store, commit: Commit) -> None:
        outlier_index_df = store.read(
            OUTLIER_HOURS_TABLE, schema="hour timestamp, label string"
        )
        stored_hours = [
            label
            for label in store.parts(DEDUPLICATED_PINGS_TABLE)
            if not label.startswith(_OUTLIER_PREFIX)
        ] or [""]
        with cached(
            batch_df.select(device_hour, partition_expr.alias("label")).distinct()
        ) as batch_hours_df:
            hour_labels_df = batch_hours_df.select(
                hour_partition_label("hour").alias("label")
            )
            hour_labels_df = hour_labels_df.where(
                col("label").between(stored_hours[0], stored_hours[-1])
            )
            candidate_labels_df = hour_labels_df.union(
                outlier_index_df.join(batch_hours_df, "hour", "left_semi").select(
                    "label"
                )
            )
            existing_df = store.read(
                DEDUPLICATED_PINGS_TABLE,
                _collect_partition_labels(candidate_labels_df),
                batch_df.schema,
            )

            deduplicated_df = first_per_group(
                batch_df, REPORT_KEY, ["slot", *ARRIVAL_ORDER]
            )
            new_reports_df = deduplicated_df.join(
                existing_df, ["taxi", "timestamp_utc"], "left_anti"
            )
            commit.append_parts(
                DEDUPLICATED_PINGS_TABLE,
                new_reports_df,
                partition_expr,
                _collect_partition_labels(batch_hours_df),
            )
            commit.replace(
                OUTLIER_HOURS_TABLE,
                outlier_index_df.union(
                    batch_hours_df.where(col("label").startswith(_OUTLIER_PREFIX))
                ).distinct(),
            )

    return start_table_sink(
        filter_usable_pings(pings).select(_REPORT_COLUMNS),
        root,
        append_new_reports,
        interval,
    )


def start_status_time(
    pings: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ping counts and credited time per taxi and status. Slots must arrive complete and in order.

    Gaps are credited as in the ten-minute load, except that exactly one ping per taxi, with its reported
    status, is carried over between slots. The totals do not depend on how slots are grouped into batches.
    """

    def update_status_totals(batch_df: DataFrame, store: Store, commit: Commit) -> None:
        state_df = store.read(CARRIED_PINGS_TABLE, schema=schemas.STATE_SCHEMA)
        replay = replay_slots(batch_df, state_df, CarryMode.REPORTED)
        credited_df = (
            replay.credited()
            .dropna(subset=["credited_status"])
            .select(
                "taxi",
                col("credited_status").alias("status"),
                lit(1).cast("long").alias("ping_count"),
                col("gap_us").alias("credited_us"),
            )
        )
        grouped = credited_df.unionByName(
            store.read(STATUS_TIME_TABLE, schema=credited_df.schema)
        ).groupBy("taxi", "status")
        commit.replace(
            STATUS_TIME_TABLE,
            grouped.agg(
                *[F.sum(name).alias(name) for name in ("ping_count", "credited_us")]
            ),
        )
        commit.replace(CARRIED_PINGS_TABLE, replay.final_state())

    # Use a constant operator so that state is keyed by taxi only.
    reports_df = (
        filter_usable_pings(pings)
        .withColumn("operator", lit(""))
        .select(_REPORT_COLUMNS)
    )
    return start_table_sink(reports_df, root, update_status_totals, interval)


def _collect_partition_labels(df: DataFrame) -> list[str]:
    """Collect the distinct hourly partition labels in ``df``: at most 48 per day, regardless of data volume."""
    return [label for (label,) in df.select("label").distinct().collect()]
