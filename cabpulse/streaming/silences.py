"""Alerts for taxis that have stopped sending pings.

The table stores each taxi's silences (gaps between pings) that exceed the timeout, plus the two unbounded
intervals before its first ping and after its last. New pings can only split or shorten silences, so the logic
that closes an alert also corrects or retracts one when a ping arrives late, and no raw pings need to be stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cabpulse.functions.times import micros_between
from cabpulse.operators.pings import CONNECTION_TIMEOUT_US, compute_activity_spans
from cabpulse.session import cached
from cabpulse.sources.store import Commit, Store
from cabpulse.streaming.sink import (
    hour_partition_label,
    collect_hour_partitions,
    start_table_sink,
)

SILENCES_TABLE = "silences"
SILENCE_SCHEMA = (
    "taxi string, silent_from timestamp, resumed_at timestamp, is_alert boolean"
)

_CLOCK_KEY = "clock_us"

# Silences are partitioned by end hour. Ongoing ones use this label, which sorts after every hourly label.
_OPEN_PARTITION = "open"


def start_silence_alerts(
    pings: DataFrame,
    root: str,
    interval: str | None = None,
    timeout_us: int = CONNECTION_TIMEOUT_US,
) -> StreamingQuery:
    """Open an alert when a taxi is silent for longer than ``timeout_us``, and close it when pings resume.

    The current time is the stream's maximum arrival time, not the wall clock, so replays produce the same alerts.
    """

    def update_silences(batch_df: DataFrame, store: Store, commit: Commit) -> None:
        with cached(
            compute_activity_spans(batch_df, "taxi", timeout_us)
        ) as activity_df:
            first_hour, batch_max_us = activity_df.agg(
                hour_partition_label(F.min("heard_from")),
                unix_micros(F.max("heard_until")),
            ).first()
            if batch_max_us is None:
                return
            clock_us = commit.notes[_CLOCK_KEY] = max(
                batch_max_us, store.notes.get(_CLOCK_KEY, batch_max_us)
            )

            # Prune older partitions: a silence that ended before the batch's earliest ping cannot change.
            affected_partitions = [
                label for label in store.parts(SILENCES_TABLE) if label >= first_hour
            ]
            duration_us = micros_between(
                "silent_from", coalesce("resumed_at", timestamp_micros(lit(clock_us)))
            )
            remaining_df = subtract_activity_spans(
                store.read(SILENCES_TABLE, affected_partitions, SILENCE_SCHEMA),
                activity_df,
                timeout_us,
            )
            with cached(
                remaining_df.withColumn(
                    "is_alert", (duration_us > timeout_us).eqNullSafe(True)
                )
            ) as silences_df:
                partition_expr = coalesce(
                    hour_partition_label("resumed_at"), lit(_OPEN_PARTITION)
                )
                labels = {
                    *affected_partitions,
                    *collect_hour_partitions(silences_df, "resumed_at"),
                    _OPEN_PARTITION,
                }
                commit.replace_parts(
                    SILENCES_TABLE,
                    silences_df.hint("rebalance"),
                    partition_expr,
                    labels,
                )

    return start_table_sink(
        pings.select("taxi", "received_at"), root, update_silences, interval
    )


def read_alerts(store: Store) -> DataFrame:
    """Read the current alerts. ``resumed_at`` is null while the taxi is still silent."""
    return (
        store.read(SILENCES_TABLE, schema=SILENCE_SCHEMA)
        .where("is_alert")
        .drop("is_alert")
    )


def subtract_activity_spans(
    silences_df: DataFrame, activity_df: DataFrame, timeout_us: int
) -> DataFrame:
    """Subtract activity spans from silences, keeping intervals that are unbounded or longer than ``timeout_us``.

    Earlier activity spans are reconstructed from the intervals between consecutive silences. They are unioned
    with the new spans and scanned in time order, and the uncovered gaps become the new silences. The number of
    spans per taxi is bounded by elapsed time, not by ping volume.
    """
    previous_silence_end = lag("resumed_at").over(
        Window.partitionBy("taxi").orderBy("silent_from")
    )
    prior_activity_df = silences_df.select(
        "taxi",
        previous_silence_end.alias("heard_from"),
        col("silent_from").alias("heard_until"),
    )
    spans_df = prior_activity_df.dropna(subset=["heard_until"]).unionByName(activity_df)

    taxi_window = Window.partitionBy("taxi").orderBy("heard_from", "heard_until")
    coverage_df = spans_df.withColumns(
        {
            "covered_until": F.max("heard_until").over(taxi_window),
            "next_from": lead("heard_from").over(taxi_window),
            "is_first_ping": (row_number().over(taxi_window) == 1)
            & col("heard_from").isNotNull(),
        }
    )
    gap_after = struct(
        col("covered_until").alias("silent_from"), col("next_from").alias("resumed_at")
    )
    gap_before = struct(
        lit(None).alias("silent_from"), col("heard_from").alias("resumed_at")
    )
    gaps_df = coverage_df.select(
        "taxi",
        inline(array_compact(array(gap_after, when(col("is_first_ping"), gap_before)))),
    )
    return gaps_df.where(
        coalesce(micros_between("silent_from", "resumed_at") > timeout_us, lit(True))
    )
