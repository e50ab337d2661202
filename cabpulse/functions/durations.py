"""Format and parse the ISO 8601 duration strings stored in the fact table.

The format is ``P{d}DT{h}H{m}M{s}S``. All four fields are present and unpadded, and the seconds have up to six
fractional digits without trailing zeros. Only the days field, which is floored, is signed:
545.5 seconds is ``P0DT0H9M5.5S`` and -2 seconds is ``P-1DT23H59M58S``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lpad,
    pmod,
    rint,
    rtrim,
    substring_index,
    when,
)

from cabpulse.functions.columns import ColumnOrName, as_column
from cabpulse.functions.times import (
    DAY_US,
    HOUR_US,
    MINUTE_US,
    SECOND_US,
    floor_divide,
    truncating_divide,
)

DURATION_PATTERN = (
    r"^P(0|-?[1-9]\d{0,7})DT(1?\d|2[0-3])H[1-5]?\dM[1-5]?\d(\.\d{0,5}[1-9])?S\z"
)

# Sentinel that legacy loads wrote for a missing duration.
MISSING_DURATION_TEXT = "NaT"


def duration_text(micros: ColumnOrName, extra_days: Column | int = 0) -> Column:
    """Format signed microseconds as a duration string.

    ``extra_days`` is added to the days field, to support totals that would overflow 64-bit microseconds.
    """
    micros = as_column(micros)
    fraction = lpad(pmod(micros, SECOND_US).cast("string"), 6, "0")
    return concat(
        lit("P"),
        (floor_divide(micros, DAY_US) + extra_days).cast("string"),
        lit("DT"),
        truncating_divide(pmod(micros, DAY_US), HOUR_US).cast("string"),
        lit("H"),
        truncating_divide(pmod(micros, HOUR_US), MINUTE_US).cast("string"),
        lit("M"),
        truncating_divide(pmod(micros, MINUTE_US), SECOND_US).cast("string"),
        rtrim(concat(lit("."), fraction), lit(".0")),
        lit("S"),
    )


def parse_duration(text: ColumnOrName) -> Column:
    """Parse a duration string into signed microseconds; return null if it is invalid."""
    text = as_column(text)

    def extract_between(start_delimiter: str, end_delimiter: str) -> Column:
        return substring_index(
            substring_index(text, end_delimiter, 1), start_delimiter, -1
        )

    micros = (
        extract_between("P", "D").cast("long") * DAY_US
        + extract_between("T", "H").cast("long") * HOUR_US
        + extract_between("H", "M").cast("long") * MINUTE_US
        + rint(extract_between("M", "S").cast("double") * SECOND_US).cast("long")
    )
    return when(text.rlike(DURATION_PATTERN), micros)
