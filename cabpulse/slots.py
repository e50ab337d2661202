"""Slots: the ten-minute batches in which positions are delivered, each labelled by its end time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, explode, lit, unix_micros

from cabpulse.functions.columns import ColumnOrName
from cabpulse.functions.times import MINUTE_US, format_iso_seconds

SLOT_MINUTES = 10
SLOT_US = SLOT_MINUTES * MINUTE_US
SLOT_LENGTH = timedelta(minutes=SLOT_MINUTES)
SLOTS_PER_DAY = timedelta(days=1) // SLOT_LENGTH

# A slot's dump endpoint is this prefix, the slot as YYYY-MM-DDThh:mm:ss, and this suffix.
ENDPOINT_PREFIX = "taxi-positions/"
ENDPOINT_SUFFIX = ".000Z"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_LABEL_FORMAT = "%Y%m%dT%H%M%SZ"

Instant = datetime | str


def utc(instant: Instant) -> datetime:
    """Convert an ISO string or a datetime to UTC. Naive values are treated as UTC, never local time."""
    value = datetime.fromisoformat(instant) if isinstance(instant, str) else instant
    return (
        value.astimezone(timezone.utc)
        if value.tzinfo
        else value.replace(tzinfo=timezone.utc)
    )


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def slot_range(first: Instant, last: Instant) -> list[datetime]:
    """Return every slot from ``first`` to ``last``, inclusive. Slots end on ten-minute boundaries."""
    first, last = utc(first), utc(last)
    if last < first:
        raise ValueError(f"The last slot {last} is before the first slot {first}.")
    first += (_EPOCH - first) % SLOT_LENGTH
    return [
        first + step * SLOT_LENGTH for step in range((last - first) // SLOT_LENGTH + 1)
    ]


def batch_slots(slots: Sequence[datetime], batch_size: int) -> list[Sequence[datetime]]:
    """Split slots into consecutive batches of at most ``batch_size``."""
    if batch_size < 1:
        raise ValueError(f"A group needs at least one slot, not {batch_size}.")
    return [
        slots[start : start + batch_size] for start in range(0, len(slots), batch_size)
    ]


def slot_label(slot: Instant) -> str:
    """Format a slot as a folder label, matching ``functions.times.folder_label`` for the same timestamp."""
    return utc(slot).strftime(_LABEL_FORMAT)


def parse_slot_label(label: str) -> datetime:
    """Parse a label produced by ``slot_label`` into a UTC datetime."""
    return utc(datetime.strptime(label, _LABEL_FORMAT))


def slot_endpoint(slot: ColumnOrName = "slot") -> Column:
    """Build the endpoint at which the service publishes a slot's position dump."""
    return concat(lit(ENDPOINT_PREFIX), format_iso_seconds(slot), lit(ENDPOINT_SUFFIX))


def collect_slots(df: DataFrame) -> list[datetime]:
    """Collect the distinct slots of ``df`` in ascending order: at most 144 per day, regardless of data volume."""
    slot_rows = df.select(unix_micros("slot")).dropna().distinct().collect()
    return sorted(from_micros(micros) for (micros,) in slot_rows)


def in_slots(slots: Sequence[datetime]) -> Column:
    """Return a predicate for rows in ``slots`` that can be pushed down to the scan."""
    return col("slot").isin(list(slots))


def explode_slots(slots: Sequence[datetime]) -> Column:
    """Return a generator expression that explodes each row into one row per slot."""
    return explode(lit(list(slots)).cast("array<timestamp>"))
