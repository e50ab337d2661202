"""Tests for temporal and geographic edge cases in the nearest accessible taxi search."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from cabpulse import schemas
from cabpulse.analytics.duckdb_sql import NEAREST_ACCESSIBLE_TAXI
from cabpulse.analytics.nearest import find_nearest_accessible_taxi
from cabpulse.analytics.queries import nearest_accessible_taxi
from tests.support import (
    assert_same_rows,
    frame,
    create_pings_df,
    collect_sorted_rows,
    run_duckdb,
)


def test_taxi_is_eligible_at_any_distance_for_one_minute_or_until_next_ping(spark):
    def make_pickup_pings(taxi, second):
        return [
            (second - 1, taxi, 0, "booked", "op"),
            (second, taxi, 1, "occupied", "op", 0.0, 179.9999),
        ]

    rows = [
        (100, "far", 0, "free", "op", 0.0, 1.0),
        (110, "near", 0, "free", "op", 0.0, -179.9999),
    ]
    rows += [
        (120, "near", 1, "off", "op"),
        (105, "plain", 0, "free", "op", 0.0, 179.9999),
    ]
    rows += [
        ping
        for second in (99, 110, 119, 120, 160, 161)
        for ping in make_pickup_pings(f"at{second:03}", second)
    ]
    taxis_df = frame(
        spark,
        schemas.TAXIS_SCHEMA,
        [("far", 1), ("far", 1), ("near", 2), ("near", 1), ("plain", 2)],
    )
    vehicles_df = frame(
        spark, schemas.VEHICLES_SCHEMA, [(1, True), (1, False), (2, None)]
    )
    result = collect_sorted_rows(
        find_nearest_accessible_taxi(
            create_pings_df(spark, rows), taxis_df, vehicles_df
        )
    )
    assert [row[3] for row in result] == [None, "near", "near", "far", "far", None]
    assert (result[1][4], result[3][4]) == pytest.approx((0.022239, 19903.88), rel=1e-4)


def test_nearest_taxi_matches_brute_force_at_all_distances_from_pole(
    spark, tmp_path, small_pieces
):
    rng = random.Random(1)
    rows = [
        (
            rng.randrange(900),
            f"taxi{rng.randrange(60)}",
            second,
            rng.choice(["free", "free", "occupied"]),
            "op",
        )
        + (90 - 10 ** rng.uniform(-4, 2), rng.uniform(-180, 180))
        for second in range(2_000)
    ]
    tables = {
        name: frame(spark, schema, []) for name, schema in schemas.TABLE_SCHEMAS.items()
    } | {
        "pings": create_pings_df(spark, rows),
        "taxis": frame(
            spark, schemas.TAXIS_SCHEMA, [(f"taxi{i}", i % 2) for i in range(60)]
        ),
        "vehicles": frame(spark, schemas.VEHICLES_SCHEMA, [(1, True)]),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    assert_same_rows(
        nearest_accessible_taxi(spark, str(tmp_path)),
        run_duckdb(NEAREST_ACCESSIBLE_TAXI, str(tmp_path)),
    )
