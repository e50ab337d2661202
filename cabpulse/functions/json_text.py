"""Strict parsing of JSON documents stored in a string column."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_keys,
    size,
    try_element_at,
    when,
)

from cabpulse.functions.columns import ColumnOrName, as_column, bind_once

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def parse_json_strict(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string containing exactly one well-formed JSON value of ``data_type``; otherwise return null.

    On its own, ``from_json`` returns partial results for a malformed document and ignores anything after the first
    value. Wrapping the input in an envelope forces the parser to consume all of it. The parsed envelope must contain
    exactly its two random sentinel keys, so the input cannot close it early or inject extra keys.
    """
    start_key = uuid.uuid4().hex
    end_key = uuid.uuid4().hex
    wrapped_json = concat(
        lit(f'{{"frame":{{"{start_key}":['),
        as_column(text),
        lit(f'],"{end_key}":[]}}}}'),
    )

    def extract_single_value(parsed: Column) -> Column:
        values = try_element_at(parsed["frame"], lit(start_key))
        is_well_formed = parsed["fault"].isNull() & (
            map_keys(parsed["frame"]) == lit([start_key, end_key])
        )
        return when(is_well_formed & (size(values) == 1), get(values, 0))

    return bind_once(
        from_json(
            wrapped_json,
            f"frame map<string, array<{data_type}>>, fault string",
            STRICT_JSON_OPTIONS,
        ),
        extract_single_value,
    )


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal number, which some operators send as a quoted string; return null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
