"""Tests for snapshots and the jobs that create, prune and restore state."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from cabpulse import schemas
from cabpulse.plans import duckdb_sql, queries, state
from cabpulse.slots import utc
from cabpulse.sources.snapshots import decode_snapshots, encode_snapshots
from cabpulse.sources.store import Store
from cabpulse.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    frame,
    create_pings_df,
    collect_sorted_rows,
    run_duckdb,
)


def test_snapshot_documents_are_column_oriented_json(spark, hostile_data):
    decoded_rows = []
    for bucket, taxi_count, payload in collect_sorted_rows(
        queries.write_state_snapshots(spark, hostile_data)
    ):
        document = json.loads(payload)
        assert list(document) == ["taxi", "timestampUTC", "status"]
        assert [len(column) for column in document.values()] == [taxi_count] * 3
        assert {taxi[:1] for taxi in document["taxi"]} == {bucket}
        for row_key, taxi in document["taxi"].items():
            decoded_rows.append(
                (
                    taxi,
                    utc(document["timestampUTC"][row_key]),
                    document["status"][row_key],
                )
            )
    assert_same_rows(
        decoded_rows,
        run_duckdb(duckdb_sql.PRUNE_STALE_STATE, hostile_data).select([0, 1, 2]),
    )


def test_large_bucket_is_encoded_as_single_document(spark):
    columns = {
        "taxi": concat(lit("a"), F.hex("id")),
        "timestamp_utc": lit(at(0)),
        "status": lit("free"),
    }
    documents_df = encode_snapshots(spark.range(500_001).withColumns(columns))
    assert collect_sorted_rows(documents_df.select("bucket", "taxi_count")) == [
        ("a", 500_001)
    ]


def test_longer_prefix_produces_more_buckets(spark):
    df = frame(
        spark,
        schemas.STATE_SCHEMA,
        [(taxi, at(0), None) for taxi in ("", "x", "x1", "x10", "x2")],
    ).drop("operator")
    documents_df = encode_snapshots(df, prefix_length=2)
    assert collect_sorted_rows(documents_df.select("bucket", "taxi_count")) == [
        ("", 1),
        ("x", 1),
        ("x1", 2),
        ("x2", 1),
    ]
    assert_same_rows(decode_snapshots(documents_df).select(df.columns), df)
    with pytest.raises(ValueError, match="at least one character"):
        encode_snapshots(df, prefix_length=0)


def test_save_snapshot_retains_previous_snapshots(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for _ in range(2):
        assert (
            state.save_snapshot(
                frame(spark, schemas.STATE_SCHEMA, [("A", at(1), "free")]), store
            ).count()
            == 1
        )
    assert store.read(state.SNAPSHOTS).select("snapshot_id").distinct().count() == 2


def test_unreadable_snapshots_are_reported(spark, tmp_path, caplog):
    # Synthetic corrupt documents.
    payloads = [
        None,
        "",
        '{"taxi": {"0": "A"',
        "{}",
        '{"taxi": 5, "status": {"0": "off"}}',
    ]
    store = Store(spark, str(tmp_path))
    decoded_df = state.read_snapshots(
        frame(spark, schemas.SNAPSHOTS_SCHEMA, enumerate(payloads)), store
    )
    assert collect_sorted_rows(decoded_df) == [(4, "0", None, None, "off")]
    reasons_df = store.read(state.UNREADABLE_SNAPSHOTS).select("snapshot_id", "reason")
    assert collect_sorted_rows(reasons_df) == [
        (0, "missing"),
        (1, "empty"),
        (2, "malformed"),
    ]
    assert "3 snapshots are unreadable" in caplog.text


def test_latest_by_device_time_ignores_duplicate_status_at_same_timestamp(spark):
    reports = [
        (9, "a", "north"),
        (9, "b", "south"),
        (9, "a", "north"),
        (9, "b", "east"),
        (8, "c", "west"),
    ]
    pings_df = create_pings_df(spark, [(0, "A", *report) for report in reports])
    assert collect_sorted_rows(state.get_latest_by_device_time(pings_df)) == [
        ("A", at(9), "b", "south")
    ]
