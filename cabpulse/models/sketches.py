"""Distinct counts, quantiles and heavy hitters computed from bounded-size summaries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from cabpulse.functions.times import micros_between, utc_date
from cabpulse.operators.pings import ARRIVAL_ORDER, build_ping_timeline
from cabpulse.operators.ranking import top_n_per_group
from cabpulse.operators.timeline import previous_row

# A HyperLogLog sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8 percent.
SKETCH_LOG_SIZE = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def taxi_sketches(facts: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct taxis for each operator and day."""
    # Hash the ID first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("taxi_id"), SKETCH_LOG_SIZE)
    return facts.groupBy("operator", utc_date("minute_start").alias("fact_date")).agg(
        sketch.alias("sketch")
    )


def active_taxis(sketches: DataFrame) -> DataFrame:
    """Estimate each operator's distinct taxis per day, plus an all-days rollup row with a null date."""
    operator = col("operator")
    day = col("fact_date")
    groups = sketches.groupingSets([[operator, day], [operator]], operator, day)
    return groups.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("taxi_estimate")
    )


def compute_gap_quantiles(
    pings: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles of device-time gaps between deduplicated pings, grouped by the later ping's operator."""
    ordered_pings = (
        build_ping_timeline(pings, ARRIVAL_ORDER, "operator")
        .annotate(previous=previous_row("timestamp_utc"))
        .rows()
    )
    gap = micros_between("previous.timestamp_utc", "timestamp_utc")
    gaps = ordered_pings.select("operator", gap.alias("gap_us")).dropna()
    quantiles = percentile_approx(
        "gap_us", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return gaps.groupBy("operator").agg(
        count("*").alias("gap_count"),
        *[
            quantiles[index].alias(f"p{percentile}_us")
            for index, percentile in enumerate(percentiles)
        ],
    )


def find_flooding_taxis(pings: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the taxis that sent at least ``min_percent`` percent of an operator's pings, including resends.

    Map-side aggregation per taxi is as cheap here as a frequency sketch, so ``ping_estimate`` is exact. At
    most 100 / ``min_percent`` taxis per operator can qualify, so only those are joined to the operator totals.
    """
    taxi_counts = (
        pings.groupBy("operator", "taxi")
        .agg(count("*").alias("ping_estimate"))
        .dropna()
    )
    operator_totals = taxi_counts.groupBy("operator").agg(
        F.sum("ping_estimate").alias("operator_pings")
    )
    top_taxis = top_n_per_group(
        taxi_counts,
        ["operator"],
        [desc("ping_estimate"), "taxi"],
        math.ceil(100 / min_percent),
    )
    is_flooding = col("ping_estimate") * 100 >= col("operator_pings") * min_percent
    flooding_taxis = top_taxis.join(operator_totals, "operator").where(is_flooding)
    return flooding_taxis.select("operator", "taxi", "operator_pings", "ping_estimate")
