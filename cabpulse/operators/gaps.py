"""The core transformation: credit the gaps between pings to a status and aggregate them into per-minute facts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from cabpulse.functions.durations import duration_text
from cabpulse.functions.times import (
    DAY_US,
    floor_time,
    micros_between,
    truncating_divide,
)
from cabpulse.operators.pings import ARRIVAL_ORDER, REPORT_KEY, filter_usable_pings
from cabpulse.operators.ranking import first_per_group
from cabpulse.operators.skew import HotKeys
from cabpulse.operators.timeline import Timeline, previous_row, row_position
from cabpulse.schemas import FACT_KEY, STATE_COLUMNS

# The gap assigned to a taxi's first ping, equal to the usual reporting interval.
DEFAULT_GAP = timedelta(seconds=5)
ONE_MINUTE = timedelta(minutes=1)

_MICROSECOND = timedelta(microseconds=1)


class CarryMode(Enum):
    """Which status of a taxi's last ping is carried over to the next load.

    ``CREDITED`` is what the state table has always stored; it loses a status change that happens on the
    last ping of a slot. ``REPORTED`` preserves that change.
    """

    CREDITED = "credited_status"
    REPORTED = "status"


def credit_gaps(
    pings: DataFrame,
    state: DataFrame | None = None,
    default_gap: timedelta = DEFAULT_GAP,
    batch_columns: Sequence[str] = (),
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the deduplicated pings with ``credited_status``, ``gap_us`` and their ``position`` within the taxi.

    A taxi's state rows come first, oldest first, followed by its pings in arrival order. Rows with a duplicate
    device timestamp are dropped. The time between two rows is attributed to the status of the earlier one,
    so each ping is credited with the previous row's status, even if null, and the device time elapsed
    since that row, which is negative for an out-of-order ping. A ping with no previous row keeps its own
    status and gets ``default_gap``.

    Rows are also partitioned by ``batch_columns``, which both inputs must have. Of the other ping columns, the
    result keeps the slot, ``seq``, both timestamps, the taxi, the status and the operator. If ``state`` is
    expensive to sample, pass precomputed ``hot_keys`` for the taxi and batch columns.
    """
    required_columns = {"slot", *ARRIVAL_ORDER, *STATE_COLUMNS, *batch_columns}
    records = filter_usable_pings(pings).select(
        [name for name in pings.columns if name in required_columns]
    )
    if state is not None:
        records = records.unionByName(
            state.select(*batch_columns, *STATE_COLUMNS), allowMissingColumns=True
        )

    # State rows take precedence because their arrival time is null, and nulls sort first.
    dedup_key = [*REPORT_KEY, *batch_columns]
    dedup_order = [*ARRIVAL_ORDER, "operator", "status"]
    partition_keys = ["taxi", *batch_columns] if hot_keys is None else hot_keys
    ordered = (
        Timeline.of(records, partition_keys, [*ARRIVAL_ORDER, "timestamp_utc"])
        .transform(lambda df: first_per_group(df, dedup_key, dedup_order))
        .annotate(
            previous=previous_row("timestamp_utc", "status"), position=row_position()
        )
        .rows()
    )
    gap = micros_between("previous.timestamp_utc", "timestamp_utc")
    credit_columns = {
        "credited_status": when(col("previous").isNull(), col("status")).otherwise(
            col("previous.status")
        ),
        "gap_us": coalesce(gap, lit(default_gap // _MICROSECOND)),
    }
    return (
        ordered.where(col("received_at").isNotNull())
        .withColumns(credit_columns)
        .drop("previous")
    )


def filter_countable_pings(credited: DataFrame) -> DataFrame:
    """Keep the pings with a credited status and an operator. The rest are left out of the facts but still delimit gaps."""
    return credited.where(
        col("credited_status").isNotNull() & col("operator").isNotNull()
    )


def summarize_gaps(
    credited: DataFrame,
    bucket: timedelta = ONE_MINUTE,
    batch_columns: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the output of ``credit_gaps`` into facts by taxi, arrival bucket, status and operator.

    Each fact has the ping count and the minimum, maximum, total and first gap as duration strings.
    A gap is attributed entirely to the arrival bucket of the ping that ends it.
    """
    if bucket < _MICROSECOND:
        raise ValueError(f"The bucket width must be positive, not {bucket}.")
    gap = col("gap_us")
    grouped = filter_countable_pings(credited).groupBy(
        *batch_columns,
        col("taxi").alias("taxi_id"),
        floor_time("received_at", bucket // _MICROSECOND).alias("minute_start"),
        col("credited_status").alias("status"),
        "operator",
    )
    # Sum whole days separately, because device clocks that are off by decades can overflow a sum of microseconds.
    aggregated = grouped.agg(
        count("*").alias("ping_count"),
        F.min(gap).alias("least"),
        F.max(gap).alias("greatest"),
        F.sum(truncating_divide(gap, DAY_US)).alias("summed_days"),
        F.sum(gap % DAY_US).alias("summed_rest"),
        min_by(gap, "position").alias("first"),
    )
    return aggregated.select(
        *batch_columns,
        *FACT_KEY,
        "ping_count",
        duration_text("least").alias("delta_min"),
        duration_text("greatest").alias("delta_max"),
        duration_text("summed_rest", col("summed_days")).alias("delta_sum"),
        duration_text("first").alias("last_connexion"),
    )


def minute_rollup(
    pings: DataFrame,
    state: DataFrame | None = None,
    bucket: timedelta = ONE_MINUTE,
    default_gap: timedelta = DEFAULT_GAP,
) -> DataFrame:
    """Count each taxi's pings and summarize their gaps per minute, status and operator, in one pass."""
    return summarize_gaps(credit_gaps(pings, state, default_gap), bucket)


def get_closing_pings(
    credited: DataFrame,
    carry: CarryMode = CarryMode.CREDITED,
    batch_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the last credited ping for each taxi and batch as a state row."""
    state_row = struct("timestamp_utc", col(carry.value).alias("status"), "operator")
    last_pings = credited.groupBy("taxi", *batch_columns).agg(
        max_by(state_row, "position").alias("last")
    )
    return last_pings.select(*batch_columns, "taxi", "last.*")
