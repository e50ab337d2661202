"""Day-ahead forecast of each operator's ping volume, used as the baseline for detecting feed failures."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    lit,
    pmod,
    struct,
    transform,
    try_divide,
    unix_micros,
    weekday,
    when,
)

from cabpulse.functions.times import (
    DAY_US,
    HOUR_US,
    floor_time,
    micros_between,
    add_micros,
    time_sequence,
    utc_date,
)
from cabpulse.schemas import FACT_COLUMNS
from cabpulse.slots import Instant, utc

# All history is used, with weights that decay exponentially at this half-life.
HALF_LIFE = timedelta(days=28)

# Weighted number of comparable days at which an operator's hourly pattern and the fleet's have equal weight.
HALF_CREDIBILITY_DAYS = 20


def forecast_volume(
    facts: DataFrame, cutoff: Instant, half_life: timedelta = HALF_LIFE
) -> DataFrame:
    """Forecast the 24 hours from ``cutoff``, which must be a whole hour, for every operator seen before it.

    Volume varies by hour of day and by day type (weekday or weekend), so each hour is predicted from an
    exponentially weighted mean of the same hour on all comparable days. An operator's own mean is noisy, so
    it is blended with its share of the fleet mean. ``actual`` is the observed volume; ``forecast`` uses only
    data from before ``cutoff``.
    """
    start = utc(cutoff)
    if start != start.replace(minute=0, second=0, microsecond=0):
        raise ValueError(f"The cut-off must be a whole hour, not {start}.")

    def decay_weight(time: Column) -> Column:
        return F.pow(
            0.5,
            micros_between(time, lit(start)) / (half_life / timedelta(microseconds=1)),
        )

    hour = col("hour_start")
    fleet_window = Window.partitionBy(hour)
    forecast_hours = explode(
        time_sequence(lit(start), lit(start + timedelta(hours=23)), HOUR_US)
    )
    operator_hours = (
        _aggregate_operator_volumes(facts, start, decay_weight(hour))
        .withColumn("hour_start", forecast_hours)
        .withColumn("observed_from", F.min("first_hour").over(fleet_window))
        .withColumn("earlier", _same_hour_on_earlier_days(hour, col("observed_from")))
        .withColumn(
            "has_alike",
            exists("earlier", lambda time: _is_weekend(time) == _is_weekend(hour)),
        )
    )

    def is_comparable_day(is_weekend: Column) -> Column:
        """Match days of the same day type, or all days if that type has not been observed."""
        return ~col("has_alike") | (is_weekend == _is_weekend(hour))

    comparable_days = F.filter(
        "earlier", lambda time: is_comparable_day(_is_weekend(time))
    )
    same_hour_cells = F.filter(
        "cells", lambda cell: cell["time_of_day"] == _time_of_day(hour)
    )
    operator_total = _array_sum(
        F.filter(same_hour_cells, lambda cell: is_comparable_day(cell["weekend"]))[
            "weighted"
        ]
    )
    share = try_divide("overall", F.sum("overall").over(fleet_window))
    total_weight = _array_sum(transform(comparable_days, decay_weight))
    credibility = total_weight / (total_weight + HALF_CREDIBILITY_DAYS)
    blended_total = credibility * operator_total + (1 - credibility) * share * F.sum(
        operator_total
    ).over(fleet_window)
    forecast = greatest(try_divide(blended_total, total_weight), lit(0.0))
    return operator_hours.select(
        "operator",
        hour,
        _array_sum(same_hour_cells["ahead"], "long").alias("actual"),
        forecast.alias("forecast"),
    )


def _aggregate_operator_volumes(
    facts: DataFrame, cutoff: datetime, weight: Column
) -> DataFrame:
    """Aggregate the facts to one row per operator seen before ``cutoff``.

    Each row has the operator's ``first_hour``, its ``overall`` weighted volume, and up to 48 ``cells``, one per
    hour of day and day type. A cell holds the ``weighted`` volume before the cutoff and the actual volume in
    the following 24 hours (``ahead``).
    """
    hour = col("hour_start")
    distinct_facts = (
        facts.select(FACT_COLUMNS)
        .where(col("minute_start") < cutoff + timedelta(days=1))
        .distinct()
    )
    cells = distinct_facts.withColumn("hour_start", floor_time("minute_start", HOUR_US))
    cells = cells.groupBy(
        "operator",
        _time_of_day(hour).alias("time_of_day"),
        _is_weekend(hour).alias("weekend"),
    ).agg(
        F.min(hour).alias("first_hour"),
        F.sum(when(hour < cutoff, weight * col("ping_count")).otherwise(0.0)).alias(
            "weighted"
        ),
        F.sum(when(hour >= cutoff, col("ping_count")).otherwise(0)).alias("ahead"),
    )
    operators = cells.groupBy("operator").agg(
        F.min("first_hour").alias("first_hour"),
        F.sum("weighted").alias("overall"),
        collect_list(struct("time_of_day", "weekend", "weighted", "ahead")).alias(
            "cells"
        ),
    )
    return operators.where(col("first_hour") < cutoff)


def _same_hour_on_earlier_days(hour: Column, observed_from: Column) -> Column:
    previous_day = add_micros(hour, -DAY_US)
    return when(
        previous_day >= observed_from,
        time_sequence(previous_day, observed_from, -DAY_US),
    ).otherwise(array())


def _array_sum(values: Column, data_type: str = "double") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def _time_of_day(time: Column) -> Column:
    return pmod(unix_micros(time), DAY_US)


def _is_weekend(time: Column) -> Column:
    return weekday(utc_date(time)) >= 5
