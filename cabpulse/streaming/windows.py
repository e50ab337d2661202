"""Streaming windowed aggregations over pings.

No watermark is set, so a ping delivered hours late is still counted in its original window.
Without a watermark Spark could never evict window state, so the state store is not used. Instead, each
micro-batch is aggregated and merged into a table partitioned by hour, rewriting only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window
from pyspark.sql.streaming import StreamingQuery

from cabpulse.functions.times import MINUTE_US, floor_time
from cabpulse.operators.enrich import get_taxi_stickers
from cabpulse.operators.pings import delay_us
from cabpulse.session import cached
from cabpulse.slots import SLOT_US
from cabpulse.sources.store import Commit, Store
from cabpulse.streaming.sink import (
    hour_partition_label,
    collect_hour_partitions,
    start_table_sink,
)

MINUTE_COUNTS_TABLE = "minute-counts"
OPERATOR_LATENESS_TABLE = "operator-lateness"
PERMIT_ACTIVITY_TABLE = "permit-activity"
TAXI_ACTIVITY_TABLE = "taxi-activity"


def start_minute_counts(
    pings: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ping count and latest arrival time per minute, operator and status, including resent pings."""
    keys = ["minute_start", "operator", "status"]

    def aggregate(batch_df: DataFrame) -> DataFrame:
        valid_df = batch_df.withColumn(
            "minute_start", floor_time("received_at")
        ).dropna(subset=["taxi", *keys])
        last_received_at = F.max("received_at").alias("last_received_at")
        return valid_df.groupBy(keys).agg(
            count("*").alias("ping_count"), last_received_at
        )

    merge_exprs = [F.sum("ping_count"), F.max("last_received_at")]
    input_df = pings.select("taxi", "received_at", "operator", "status")
    return _start_window_aggregation(
        input_df, root, MINUTE_COUNTS_TABLE, keys, aggregate, merge_exprs, interval
    )


def start_operator_lateness(
    pings: DataFrame,
    root: str,
    interval: str | None = None,
    late_after_us: int = MINUTE_US,
) -> StreamingQuery:
    """Maintain each operator's share of late pings over ten-minute windows that slide every five minutes."""
    keys = ["window_start", "operator"]

    def aggregate(batch_df: DataFrame) -> DataFrame:
        late_count = count_if(delay_us() > late_after_us)
        windowed_df = batch_df.withColumn(
            "window_start", window("received_at", "10 minutes", "5 minutes")["start"]
        )
        return windowed_df.groupBy(keys).agg(
            count("*").alias("ping_count"),
            late_count.alias("late_count"),
            (late_count / count("*")).alias("late_share"),
            F.max(delay_us()).alias("max_delay_us"),
        )

    total_pings = F.sum("ping_count")
    late_pings = F.sum("late_count")
    merge_exprs = [
        total_pings,
        late_pings,
        late_pings / total_pings,
        F.max("max_delay_us"),
    ]
    input_df = pings.select("operator", "received_at", "timestamp_utc").dropna()
    return _start_window_aggregation(
        input_df, root, OPERATOR_LATENESS_TABLE, keys, aggregate, merge_exprs, interval
    )


def start_permit_activity(
    pings: DataFrame,
    root: str,
    taxis: DataFrame,
    ads: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ping, occupied ping and exact distinct taxi counts per permit sticker and ten-minute window.

    Distinct counts are not additive across micro-batches, so a second table stores the counts per taxi
    and window. Only these aggregates, not the raw pings, are joined to the registry tables.
    """
    stickers_df = get_taxi_stickers(taxis, ads)
    sum_exprs = [F.sum(name).alias(name) for name in ("ping_count", "occupied_count")]

    def upsert_batch(batch_df: DataFrame, store: Store, commit: Commit) -> None:
        updates_df = batch_df.dropna(subset=["taxi", "received_at"]).select(
            floor_time("received_at", SLOT_US).alias("window_start"),
            "taxi",
            lit(1).cast("long").alias("ping_count"),
            col("status").eqNullSafe("occupied").cast("long").alias("occupied_count"),
        )
        partitions = collect_hour_partitions(updates_df, "window_start")
        existing_df = store.read(TAXI_ACTIVITY_TABLE, partitions, updates_df.schema)
        with cached(
            updates_df.unionByName(existing_df)
            .groupBy("window_start", "taxi")
            .agg(*sum_exprs)
        ) as per_taxi_df:
            joined_df = per_taxi_df.join(stickers_df, "taxi")
            per_sticker_df = joined_df.groupBy("window_start", "vdm_vignette").agg(
                *sum_exprs, count("*").alias("taxi_count")
            )
            commit.replace_parts(
                TAXI_ACTIVITY_TABLE,
                per_taxi_df,
                hour_partition_label("window_start"),
                partitions,
            )
            commit.replace_parts(
                PERMIT_ACTIVITY_TABLE,
                per_sticker_df,
                hour_partition_label("window_start"),
                partitions,
            )

    return start_table_sink(
        pings.select("taxi", "received_at", "status"), root, upsert_batch, interval
    )


def _start_window_aggregation(
    pings: DataFrame,
    root: str,
    table: str,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    merge_exprs: Sequence[Column],
    interval: str | None,
) -> StreamingQuery:
    """Maintain a table whose first key is the window start. ``merge_exprs`` combines aggregates across batches."""

    def upsert_batch(batch_df: DataFrame, store: Store, commit: Commit) -> None:
        with cached(aggregate(batch_df)) as updates_df:
            partitions = collect_hour_partitions(updates_df, keys[0])
            merged_df = (
                updates_df.unionByName(store.read(table, partitions, updates_df.schema))
                .groupBy(*keys)
                .agg(*merge_exprs)
            )
            commit.replace_parts(
                table,
                merged_df.toDF(*updates_df.columns),
                hour_partition_label(keys[0]),
                partitions,
            )

    return start_table_sink(pings, root, upsert_batch, interval)
