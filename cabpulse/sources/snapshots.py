"""Encode and decode state snapshots, which store a table as column-oriented JSON documents.

A document looks like ``{"taxi": {label: value}, "timestampUTC": {label: time}, "status": {label: value}}``.
Each label identifies a row and is only meaningful within its own document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    from_json,
    map_from_arrays,
    map_zip_with,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    when,
)

from cabpulse.functions.json_text import parse_json_strict
from cabpulse.functions.times import parse_time_text, time_text

SNAPSHOT_FIELDS = ("taxi", "timestampUTC", "status")

# Read fields as strings first so that a type mismatch in one does not affect the others.
_DOCUMENT_SCHEMA = (
    "struct<" + ", ".join(f"{name}: string" for name in SNAPSHOT_FIELDS) + ">"
)


def encode_snapshots(state_df: DataFrame, prefix_length: int = 1) -> DataFrame:
    """Serialize state (one row per taxi) to one JSON document per ``bucket``, with ``taxi_count`` and ``donnees``.

    Taxis are bucketed by the first ``prefix_length`` characters of their ID, and IDs are used as row labels. Each
    document is built in memory by a single task, at about 100 bytes per taxi, so large fleets need a longer prefix.
    """
    if prefix_length < 1:
        raise ValueError(
            f"A bucket needs a prefix of at least one character, not {prefix_length}."
        )
    row_struct = struct(
        "taxi", time_text("timestamp_utc").alias("timestampUTC"), "status"
    )
    grouped = state_df.groupBy(substring("taxi", 1, prefix_length).alias("bucket"))
    buckets_df = grouped.agg(sort_array(collect_list(row_struct)).alias("rows"))
    field_maps = [
        map_from_arrays("rows.taxi", f"rows.{name}").alias(name)
        for name in SNAPSHOT_FIELDS
    ]
    taxi_count = size("rows").cast("long")
    return buckets_df.select(
        "bucket",
        taxi_count.alias("taxi_count"),
        to_json(struct(field_maps)).alias("donnees"),
    )


def decode_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Explode each valid document into one row per label, passing through the other input columns.

    Appends ``row_label``, ``taxi``, ``timestamp_utc`` and ``status``. A value is null if its label is
    missing from that field, or if it is a timestamp that cannot be parsed.
    """

    def parse_field_map(name: str) -> Column:
        return coalesce(
            from_json(col("members")[name], "map<string, string>"), create_map()
        )

    # map_zip_with matches labels by hash; a separate map lookup per label would take quadratic time.
    taxi_time_pairs = map_zip_with(
        parse_field_map("taxi"),
        parse_field_map("timestampUTC"),
        lambda label, taxi, timestamp: array(taxi, timestamp),
    )
    rows_by_label = map_zip_with(
        taxi_time_pairs,
        parse_field_map("status"),
        lambda label, pair, status: struct(
            pair[0].alias("taxi"), pair[1].alias("time"), status.alias("status")
        ),
    )
    passthrough_columns = [name for name in snapshots_df.columns if name != "donnees"]
    return (
        snapshots_df.withColumn(
            "members", parse_json_strict("donnees", _DOCUMENT_SCHEMA)
        )
        .select(*passthrough_columns, explode(rows_by_label).alias("row_label", "row"))
        .select(
            *passthrough_columns,
            "row_label",
            "row.taxi",
            parse_time_text("row.time").alias("timestamp_utc"),
            "row.status",
        )
    )


def unreadable_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return snapshots that are not a single valid JSON object, with a ``reason``: missing, empty or malformed."""
    payload = col("donnees")
    reason = (
        when(payload.isNull(), "missing")
        .when(payload == "", "empty")
        .otherwise("malformed")
    )
    return snapshots_df.where(
        parse_json_strict(payload, _DOCUMENT_SCHEMA).isNull()
    ).withColumn("reason", reason)
