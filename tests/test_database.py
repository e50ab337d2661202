"""Test JDBC loading against an in-process embedded Derby database."""

from __future__ import annotations

from itertools import count
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from cabpulse import schemas
from cabpulse.operators.gaps import minute_rollup
from cabpulse.plans import duckdb_sql, queries
from cabpulse.sources.database import (
    DIALECTS,
    FACT_TABLE,
    SNAPSHOT_TABLE,
    STATE_TABLE,
    get_configured_database,
)
from cabpulse.sources.snapshots import decode_snapshots, encode_snapshots
from cabpulse.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    at,
    frame,
    collect_sorted_rows,
    run_duckdb,
    slot,
)


@pytest.fixture
def database(spark):
    database = get_configured_database(spark)
    database.create_tables()
    return database


def test_upsert_updates_only_specified_columns(spark, hostile_data, database):
    pings_df, state_df = read_tables(spark, hostile_data, "pings", "last_connexions")
    database.append("opening", STATE_TABLE, state_df)
    database.upsert(
        STATE_TABLE,
        pings_df.dropna(subset=["taxi", "timestamp_utc"]),
        schemas.STATE_KEY,
        ["status"],
        ["seq"],
    )
    assert_same_rows(
        database.read(STATE_TABLE),
        run_duckdb(duckdb_sql.UPSERT_LISTED_COLUMNS, hostile_data),
    )


def test_append_is_idempotent_when_task_retry_stages_rows_twice(spark, database):
    state_df = frame(spark, schemas.STATE_SCHEMA, [("A", at(1), None, None)] * 2)
    original_jdbc = DataFrameWriter.jdbc
    call_counter = count()

    def duplicate_first_write(*args):
        for _ in range(1 if next(call_counter) else 2):
            original_jdbc(*args)

    with patch.object(DataFrameWriter, "jdbc", duplicate_first_write):
        database.append("opening", STATE_TABLE, state_df)
    database.append("opening", STATE_TABLE, state_df)
    assert_same_rows(database.read(STATE_TABLE), state_df)


def test_large_snapshots_round_trip_through_database(spark, database):
    state_df = frame(
        spark, schemas.STATE_SCHEMA, [(f"x'{i}", at(i), "free") for i in range(2000)]
    ).drop("operator")
    database.append("snapshot", SNAPSHOT_TABLE, encode_snapshots(state_df))
    assert_same_rows(
        decode_snapshots(database.read(SNAPSHOT_TABLE)).select(state_df.columns),
        state_df,
    )


def test_read_partitions_fixed_length_ids_evenly(spark, database):
    ids = [f"{i:07}"[::-1] for i in range(2_000)] + ["", " ", "x", "'; --", "é😀"]
    state_df = frame(spark, schemas.STATE_SCHEMA, [(taxi, at(0)) for taxi in ids])
    database.append("opening", STATE_TABLE, state_df)
    assert_same_rows(database.read(STATE_TABLE), state_df)
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            database.read(STATE_TABLE).groupBy(spark_partition_id()).count()
        )
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 300


def test_rejects_text_that_derby_would_truncate(spark, database):
    with pytest.raises(ValueError, match="too long"):
        database.append(
            "opening",
            STATE_TABLE,
            frame(spark, schemas.STATE_SCHEMA, [("A", at(0), "😀" * 20_000)]),
        )
    assert database.read(STATE_TABLE).isEmpty()


def test_postgresql_dialect_generates_expected_sql():
    postgresql = DIALECTS["postgresql"]
    columns = '"taxi" TEXT, "timestampUTC" TIMESTAMP WITH TIME ZONE, "status" TEXT, "operator" TEXT'
    assert (
        postgresql.create("new", STATE_TABLE, staging=True)
        == f"CREATE TABLE new ({columns})"
    )
    assert '"time" TIMESTAMP WITH TIME ZONE' in postgresql.create(
        "table_taxi", FACT_TABLE
    )
    assert postgresql.insert(SNAPSHOT_TABLE, "new") == (
        'INSERT INTO last_test ("donnees") SELECT staged."donnees" FROM new staged'
    )

    status = 'CAST(staged."status" AS TEXT)'
    operator = 'CAST(staged."operator" AS TEXT)'
    join_condition = f'kept."taxi" = staged."taxi" AND kept."operator" = {operator}'
    assert postgresql.upsert(STATE_TABLE, "new", schemas.STATE_KEY, ["status"]) == [
        'CREATE INDEX new_key ON new ("taxi")',
        f'UPDATE last_connexions kept SET "status" = (SELECT {status} FROM new staged WHERE {join_condition})'
        f" WHERE EXISTS (SELECT 1 FROM new staged WHERE {join_condition})",
        'INSERT INTO last_connexions ("taxi", "timestampUTC", "status", "operator")'
        f' SELECT staged."taxi", staged."timestampUTC", {status}, {operator} FROM new staged'
        f" WHERE NOT EXISTS (SELECT 1 FROM last_connexions kept WHERE {join_condition})",
    ]
