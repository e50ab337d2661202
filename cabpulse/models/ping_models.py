"""Models that score individual pings for dropout risk and occupancy probability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    least,
    lit,
    when,
    xxhash64,
)

from cabpulse.functions.geo import distance_km, grid_cell_index, has_valid_location
from cabpulse.functions.times import MINUTE_US, SECOND_US, micros_between
from cabpulse.models.classifier import Classifier, log_bucket
from cabpulse.operators.pings import DEVICE_ORDER, build_ping_timeline
from cabpulse.operators.timeline import (
    Timeline,
    next_row,
    previous_row,
    previous_row_where,
    row_position,
    running_sum,
)
from cabpulse.session import checkpoint
from cabpulse.slots import Instant, utc

DROPOUT_US = MINUTE_US

# Each taxi's dropout rate is smoothed with a prior of one dropout in this many pings.
_PRIOR_PINGS = 100

_SPEED_BUCKET_KMH = 5
_MAX_SPEED_KMH = 70

# A neighbouring ping is only informative within these limits, which pings under a shared taxi ID rarely meet.
_NEIGHBOUR_US = 3 * MINUTE_US
_NEIGHBOUR_KM = 1.0


def dropout_risk(pings: DataFrame, last_training_slot: Instant) -> DataFrame:
    """Score deduplicated pings after ``last_training_slot`` with the ``risk`` that the next gap exceeds one minute.

    The model is trained on slots up to and including ``last_training_slot``. Its features are the ping's
    device, app version and district, the preceding gap, and the taxi's dropout rate so far; none use future
    data. ``dropout`` is the observed label. Each taxi's last ping has no label and is excluded.
    """
    gap = micros_between("previous.timestamp_utc", "timestamp_utc")
    history = (
        build_ping_timeline(
            pings, DEVICE_ORDER, "slot", "device", "app_version", "lat", "lon"
        )
        .annotate(
            previous=previous_row("timestamp_utc"), following=next_row("timestamp_utc")
        )
        .annotate(
            sent=row_position(),
            dropouts=running_sum(when(gap > DROPOUT_US, 1).otherwise(0)),
        )
        .rows()
    )
    features = {
        "device_kind": xxhash64("device"),
        "software": col("app_version"),
        "district": _place(50),
        "last_gap": coalesce(log_bucket(gap / SECOND_US + 1), lit(-1)),
        "dropout_rate": log_bucket(
            (col("dropouts") + 1) / (col("sent") + _PRIOR_PINGS), 2
        ),
    }
    is_dropout = micros_between("timestamp_utc", "following.timestamp_utc") > DROPOUT_US
    labelled = history.withColumns({**features, "dropout": is_dropout}).dropna(
        subset=["dropout"]
    )
    examples = checkpoint(labelled.select("seq", "slot", "taxi", "dropout", *features))

    is_training = col("slot") <= utc(last_training_slot)
    model = Classifier.fit(examples.where(is_training), list(features), "dropout")
    return model.score(examples.where(~is_training), "risk").select(
        "seq", "taxi", "dropout", "risk"
    )


def occupancy_probability(pings: DataFrame, last_training_slot: Instant) -> DataFrame:
    """Estimate the occupancy ``probability`` for pings with no status and for all pings after ``last_training_slot``.

    The model is trained on pings with a status up to and including ``last_training_slot``. Its features use
    only movement and location, never status: taxis drive faster with a passenger, and a stationary taxi is
    scored by its last moving speed and by whether vacant taxis tend to wait at its location. ``occupied`` is
    the reported label, if any.
    """
    motion_cols = ["timestamp_utc", "speed", "lat", "lon"]
    input_df = pings.select("taxi", "seq", "slot", "status", *motion_cols)
    timeline = Timeline.of(input_df, ["taxi"], ["timestamp_utc", "seq"]).annotate(
        last_moving=previous_row_where(col("speed") > 0, *motion_cols),
        following=next_row(*motion_cols),
    )

    def neighbour_speed_feature(neighbour_col: str) -> Column:
        time, speed, lat, lon = (col(neighbour_col)[name] for name in motion_cols)
        is_too_far = (distance_km("lat", "lon", lat, lon) > _NEIGHBOUR_KM).eqNullSafe(
            True
        )
        is_nearby = (
            F.abs(micros_between(time, "timestamp_utc")) <= _NEIGHBOUR_US
        ) & ~is_too_far
        return concat_ws("/", col("speed") > 0, when(is_nearby, _speed_bucket(speed)))

    features = {
        "own_speed": _speed_bucket(col("speed")),
        "earlier_speed": neighbour_speed_feature("last_moving"),
        "later_speed": neighbour_speed_feature("following"),
        "standing_at": when(col("speed") == 0, _place(100)),
    }
    labelled = timeline.rows().withColumns(
        {**features, "occupied": col("status") == "occupied"}
    )
    examples = checkpoint(labelled.select("seq", "slot", "occupied", *features))

    is_training = (col("slot") <= utc(last_training_slot)) & col("occupied").isNotNull()
    model = Classifier.fit(examples.where(is_training), list(features), "occupied")
    return model.score(examples.where(~is_training), "probability").select(
        "seq", "occupied", "probability"
    )


def _speed_bucket(speed: Column) -> Column:
    """Return the speed bucket: 0 if stationary, or null if the speed is unknown (devices report this as -1)."""
    return when(speed >= 0, ceil(least(speed, lit(_MAX_SPEED_KMH)) / _SPEED_BUCKET_KMH))


def _place(cells_per_degree: int) -> Column:
    return when(
        has_valid_location(),
        xxhash64(
            grid_cell_index("lat", cells_per_degree),
            grid_cell_index("lon", cells_per_degree),
        ),
    )
