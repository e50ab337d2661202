"""Feed health metrics for each dispatch operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lag,
    lead,
    least,
    min_by,
    posexplode,
    struct,
    timestamp_micros,
    when,
)

from cabpulse.functions.times import (
    MINUTE_US,
    SECOND_US,
    time_bucket_index,
    micros_between,
)
from cabpulse.operators.pings import (
    ARRIVAL_ORDER,
    compute_activity_spans,
    deduplicate_pings,
    build_ping_timeline,
)
from cabpulse.operators.ranking import top_n_per_group
from cabpulse.operators.timeline import previous_row


def rank_longest_silences(pings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each operator's ``top_n`` taxis by longest arrival gap between consecutive deduplicated pings.

    A gap is attributed to the operator of the ping that ends it. Each taxi appears at most once per operator.
    """
    ordered = (
        build_ping_timeline(pings, ARRIVAL_ORDER, "operator")
        .annotate(previous=previous_row("received_at"))
        .rows()
    )
    gaps = ordered.select(
        "operator",
        "taxi",
        col("previous.received_at").alias("silent_from"),
        micros_between("previous.received_at", "received_at").alias("silence_us"),
    ).where(col("operator").isNotNull() & (col("silence_us") > 0))
    longest_gaps = gaps.groupBy("taxi", "operator").agg(
        min_by("silent_from", struct(-col("silence_us"), "silent_from")).alias(
            "silent_from"
        ),
        F.max("silence_us").alias("silence_us"),
    )
    ranked = top_n_per_group(
        longest_gaps, ["operator"], [desc("silence_us"), "taxi"], top_n
    )
    return ranked.select("operator", "place", "taxi", "silent_from", "silence_us")


def detect_feed_outages(
    pings: DataFrame,
    timeout_us: int = 120 * SECOND_US,
    backlog_us: int = 10 * SECOND_US,
) -> DataFrame:
    """Return the periods longer than ``timeout_us`` in which no pings arrived from an operator.

    ``backlog_pings`` counts the pings received in the first ``backlog_us`` after the feed recovered.
    """
    previous_span_end = lag("heard_until").over(
        Window.partitionBy("operator").orderBy("heard_from")
    )
    outages = (
        compute_activity_spans(pings, "operator", timeout_us)
        .select(
            "operator",
            previous_span_end.alias("silent_from"),
            col("heard_from").alias("silent_until"),
        )
        .withColumn("silence_us", micros_between("silent_from", "silent_until"))
        .where(col("silence_us") > timeout_us)
    )

    # A backlog window spans at most two adjacent buckets of width backlog_us, so the range join becomes an equi-join.
    first_bucket = time_bucket_index("silent_until", backlog_us)
    recovery_buckets = outages.withColumn(
        "bucket", explode(array(first_bucket, first_bucket + 1))
    )
    arrival_counts = pings.groupBy("operator", "received_at").count()
    bucketed_arrivals = arrival_counts.withColumn(
        "bucket", time_bucket_index("received_at", backlog_us)
    )
    in_backlog = micros_between("silent_until", "received_at").between(
        0, backlog_us - 1
    )
    backlog = bucketed_arrivals.join(recovery_buckets, ["operator", "bucket"]).where(
        in_backlog
    )
    return backlog.groupBy(outages.columns).agg(F.sum("count").alias("backlog_pings"))


def compute_rolling_activity(pings: DataFrame, window_minutes: int = 10) -> DataFrame:
    """Count each operator's deduplicated pings and distinct taxis per arrival minute and over a rolling window.

    The rolling distinct count is a running sum of deltas, which avoids collecting sets of taxis. A taxi adds 1
    for each minute in which it reports, and subtracts 1 after ``window_minutes`` or at its next active minute,
    whichever comes first. Both window specs process at most one row per minute and partition key.
    """
    minute = col("minute")
    operator_pings = deduplicate_pings(pings).dropna(subset=["operator"])
    arrival_minute = time_bucket_index("received_at", MINUTE_US)
    taxi_minutes = operator_pings.groupBy(
        "taxi", "operator", arrival_minute.alias("minute")
    ).count()
    next_minute = lead(minute).over(
        Window.partitionBy("taxi", "operator").orderBy(minute)
    )
    active_intervals = (
        taxi_minutes.withColumn("leaves", least(next_minute, minute + window_minutes))
        .groupBy("operator", "minute", "leaves")
        .agg(F.sum("count").alias("pings"), count("*").alias("taxis"))
    )

    is_start = col("event") == 0
    interval_endpoints = posexplode(array(minute, "leaves")).alias("event", "minute")
    events = active_intervals.select("operator", "pings", "taxis", interval_endpoints)
    deltas = events.groupBy("operator", minute).agg(
        F.sum(when(is_start, col("pings"))).alias("ping_count"),
        F.sum(when(is_start, col("taxis"))).alias("taxi_count"),
        F.sum(when(is_start, col("taxis")).otherwise(-col("taxis"))).alias("change"),
    )
    operator_window = Window.partitionBy("operator").orderBy(minute)
    return deltas.select(
        "operator",
        timestamp_micros(minute * MINUTE_US).alias("minute_start"),
        "ping_count",
        "taxi_count",
        F.sum("ping_count")
        .over(operator_window.rangeBetween(1 - window_minutes, 0))
        .alias("rolling_pings"),
        F.sum("change").over(operator_window).alias("rolling_taxis"),
    ).dropna(subset=["ping_count"])
