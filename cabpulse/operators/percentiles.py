"""Exact percentiles of groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cabpulse.operators.timeline import Timeline, key_total, running_sum
from cabpulse.session import checkpoint


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return each distinct ``value`` per group with its ``count``, cumulative count ``at_or_below`` and group ``total``.

    Spark's built-in exact ``percentile`` collects all of a group's values in one task, whereas this splits a
    large group across tasks. Aggregate the result with ``nearest_rank_percentile``.
    """
    counts = checkpoint(df.groupBy(*keys, value.alias("value")).count())
    ordered_counts = Timeline.of(counts, keys, ["value"])
    return ordered_counts.annotate(
        at_or_below=running_sum("count"), total=key_total("count")
    ).rows()


def nearest_rank_percentile(percent: int) -> Column:
    """Aggregate a ``cumulative_distribution`` to the smallest value with at least ``percent`` of rows at or below it."""
    return F.min(when(col("at_or_below") * 100 >= col("total") * percent, col("value")))
