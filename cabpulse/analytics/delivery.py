"""Ping delivery reports: duplicates, out-of-order arrivals, latency and slot boundary effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from cabpulse.functions.times import (
    MINUTE_US,
    floor_time,
    micros_between,
    format_iso_seconds,
    add_micros,
)
from cabpulse.operators.gaps import filter_countable_pings, credit_gaps
from cabpulse.operators.percentiles import (
    cumulative_distribution,
    nearest_rank_percentile,
)
from cabpulse.operators.pings import (
    ARRIVAL_ORDER,
    CLOCK_TOLERANCE_US,
    REPORT_KEY,
    delay_us,
    is_usable,
    deduplicate_pings,
    build_ping_timeline,
    filter_usable_pings,
)
from cabpulse.operators.replay import replay_slots
from cabpulse.operators.skew import find_hot_keys, aggregate_per_key
from cabpulse.operators.timeline import Timeline, previous_row, row_position
from cabpulse.session import checkpoint
from cabpulse.slots import SLOT_MINUTES, SLOT_US
from cabpulse.sources.positions import (
    filter_valid_reports,
    reports_to_pings,
    validate_dumps,
)


def count_report_copies(pings: DataFrame) -> DataFrame:
    """Count the ``copies`` of each distinct combination of taxi, device time and status, including nulls."""
    return pings.groupBy("taxi", "timestamp_utc", "status").agg(
        count("*").alias("copies")
    )


def find_duplicate_reports(pings: DataFrame) -> DataFrame:
    """Return duplicated reports with the retained copy's ``seq``, distinct value counts and arrival time spread."""
    usable = filter_usable_pings(pings)
    regular_pings, hot_key_pings = find_hot_keys(usable, REPORT_KEY).divide(usable)

    # Distinct counts are expensive and most reports have no duplicates, so filter those reports out first.
    with_counts = regular_pings.withColumn(
        "copies", count("*").over(Window.partitionBy(*REPORT_KEY))
    )
    duplicates = with_counts.where(col("copies") > 1).drop("copies")
    reports = (
        (duplicates if hot_key_pings is None else duplicates.unionByName(hot_key_pings))
        .groupBy("taxi", "timestamp_utc")
        .agg(
            count("*").alias("copies"),
            F.min(struct(*ARRIVAL_ORDER))["seq"].alias("kept_seq"),
            # Wrap each column in a struct so that count_distinct counts null as a value.
            *[
                count_distinct(struct(name)).alias(f"{name}_count")
                for name in ("status", "operator", "slot")
            ],
            micros_between(F.min("received_at"), F.max("received_at")).alias(
                "spread_us"
            ),
        )
    )
    return reports.where(col("copies") > 1)


def rank_pings(pings: DataFrame) -> DataFrame:
    """Rank each taxi's pings by arrival time and by device time, including duplicates and sorting nulls first."""
    return (
        Timeline.of(
            pings.dropna(subset=["taxi"]).select(*REPORT_KEY, *ARRIVAL_ORDER),
            ["taxi"],
            ARRIVAL_ORDER,
        )
        .annotate(arrival_rank=row_position())
        .ordered_by(["timestamp_utc", "seq"])
        .annotate(device_rank=row_position())
        .rows()
        .select("seq", "taxi", "arrival_rank", "device_rank")
    )


def find_out_of_order_pings(pings: DataFrame) -> DataFrame:
    """Return deduplicated pings with an earlier device time than the taxi's previous ping in arrival order."""
    ordered = (
        build_ping_timeline(pings, ARRIVAL_ORDER, "operator")
        .annotate(previous=previous_row("timestamp_utc"))
        .rows()
    )
    return ordered.select(
        "seq",
        "taxi",
        "operator",
        floor_time("received_at").alias("minute_start"),
        micros_between("previous.timestamp_utc", "timestamp_utc").alias("gap_us"),
        delay_us().alias("delay_us"),
    ).where(col("gap_us") < 0)


def compute_delay_percentiles(pings: DataFrame) -> DataFrame:
    """Compute exact delay percentiles of deduplicated pings per operator and app version, including null keys.

    ``ahead_count`` counts pings with a negative delay, which can only result from clock skew.
    """
    keys = ["operator", "app_version"]
    delays = cumulative_distribution(deduplicate_pings(pings), keys, delay_us())
    return delays.groupBy(keys).agg(
        F.sum("count").alias("ping_count"),
        F.sum(when(col("value") < 0, col("count")).otherwise(0)).alias("ahead_count"),
        *[
            nearest_rank_percentile(percentile).alias(f"p{percentile}_us")
            for percentile in (50, 95, 99)
        ],
        F.max("value").alias("max_us"),
    )


def detect_clock_skew(
    pings: DataFrame,
    max_delay_us: int = SLOT_US,
    tolerance_us: int = CLOCK_TOLERANCE_US,
) -> DataFrame:
    """Return taxis with a skewed device clock, with ``median_delay_us`` as the approximate correction.

    The check uses the median because a backlog delays only some pings, while clock skew shifts all of them.
    A clock is ``ahead`` if the median is below ``-tolerance_us`` and ``behind`` if it is above ``max_delay_us``.
    """
    delays = cumulative_distribution(deduplicate_pings(pings), ["taxi"], delay_us())
    delay_stats = delays.groupBy("taxi").agg(
        F.sum("count").alias("ping_count"),
        nearest_rank_percentile(50).alias("median_delay_us"),
    )
    median = col("median_delay_us")
    skew_direction = when(median < -tolerance_us, "ahead").when(
        median > max_delay_us, "behind"
    )
    return delay_stats.withColumn("clock", skew_direction).dropna()


def count_cumulative_slot_arrivals(pings: DataFrame) -> DataFrame:
    """Count the pings in each slot that arrived before each of its eleven minute boundaries."""

    def minute_boundary(index: Column | int) -> Column:
        return add_micros("slot", index * MINUTE_US - SLOT_US)

    count_exprs = [
        count_if(col("received_at") < minute_boundary(index))
        for index in range(SLOT_MINUTES + 1)
    ]
    slot_counts = pings.groupBy("slot").agg(array(count_exprs).alias("counts"))
    exploded = slot_counts.select(
        "slot", posexplode("counts").alias("boundary_no", "pings_before")
    )
    return exploded.withColumn("boundary", minute_boundary(col("boundary_no"))).select(
        "slot",
        "boundary_no",
        "boundary",
        format_iso_seconds("boundary").alias("boundary_text"),
        "pings_before",
    )


def audit_timestamp_text_order(dumps: DataFrame) -> DataFrame:
    """Count, per slot, how often string and timestamp comparisons disagree for a taxi's consecutive reports.

    Fractional seconds vary in length, so ``05.5Z`` sorts after ``05.500Z`` although both are the same instant.
    """
    time_columns = ["timestamp_utc", "device_time_text"]
    reports = checkpoint(
        reports_to_pings(filter_valid_reports(validate_dumps(dumps))).select(
            "slot", "taxi", *ARRIVAL_ORDER, *time_columns
        )
    )
    pairs = (
        Timeline.of(reports, ["taxi", "slot"], ARRIVAL_ORDER)
        .annotate(previous=previous_row(*time_columns))
        .rows()
    )
    later_by_time, later_by_text = (
        col(name) > col("previous")[name] for name in time_columns
    )
    return (
        pairs.dropna(subset=["previous"])
        .groupBy("slot")
        .agg(
            count("*").alias("pair_count"),
            count_if(later_by_text).alias("later_by_text"),
            count_if(later_by_time).alias("later_by_time"),
            count_if(later_by_text != later_by_time).alias("disagreements"),
        )
    )


def reconcile_slot_loads(pings: DataFrame, state: DataFrame) -> DataFrame:
    """Count each slot's pings by their outcome in an incremental, slot-by-slot load.

    A ping is ``unusable``, ``dropped_by_state`` (its device time is already in the slot's initial state),
    ``dropped_in_slot`` (a later duplicate within the slot) or ``kept``. The state stores only each taxi's last
    ping, so any other ping resent in a later slot is kept again; ``counted_again`` counts that subset of ``kept``.
    """
    replay = replay_slots(pings, state)
    keys = [*REPORT_KEY, "slot"]
    ping_keys = replay.pings.select(*keys, lit(False).alias("in_state"))
    combined_keys = ping_keys.unionByName(
        replay.openings().select(*keys, lit(True).alias("in_state"))
    )

    def classify_reports(df: DataFrame) -> DataFrame:
        copies = col("copies")
        is_in_state = col("held")
        reports = df.groupBy(keys).agg(
            count_if(~col("in_state")).alias("copies"),
            bool_or("in_state").alias("held"),
        )
        first_kept_slot = F.min(when(~is_in_state, col("slot"))).over(
            Window.partitionBy(*REPORT_KEY)
        )
        return reports.where(copies > 0).select(
            "slot",
            when(is_in_state, copies).alias("dropped_by_state"),
            when(~is_in_state, copies - 1).alias("dropped_in_slot"),
            when(~is_in_state, 1).alias("kept"),
            when(~is_in_state & (first_kept_slot < col("slot")), 1).alias(
                "counted_again"
            ),
        )

    unusable = pings.where(~is_usable()).select("slot", lit(1).alias("unusable"))
    outcomes = unusable.unionByName(
        aggregate_per_key(combined_keys, REPORT_KEY, classify_reports),
        allowMissingColumns=True,
    ).fillna(0)
    return outcomes.groupBy("slot").agg(
        *[F.sum(name).alias(name) for name in outcomes.columns[1:]]
    )


def compute_batch_boundary_drift(pings: DataFrame, state: DataFrame) -> DataFrame:
    """Return taxi and status pairs whose counts or durations differ between slot-by-slot and single-pass loads."""

    def aggregate_totals(credited: DataFrame, prefix: str) -> DataFrame:
        grouped = filter_countable_pings(credited).groupBy(
            "taxi", col("credited_status").alias("status")
        )
        return grouped.agg(
            count("*").alias(f"{prefix}_count"), F.sum("gap_us").alias(f"{prefix}_us")
        )

    incremental_totals = aggregate_totals(
        replay_slots(pings, state).credited(), "slotwise"
    )
    single_pass_totals = aggregate_totals(credit_gaps(pings, state), "single")
    joined = incremental_totals.join(
        single_pass_totals, ["taxi", "status"], "full"
    ).fillna(0)
    has_drift = (col("slotwise_count") != col("single_count")) | (
        col("slotwise_us") != col("single_us")
    )
    return joined.where(has_drift).select(
        "taxi", "status", "slotwise_count", "single_count", "slotwise_us", "single_us"
    )
