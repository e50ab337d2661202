"""Tests for column expressions. The malformed strings are synthetic test data."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, parse_json, to_json

from cabpulse.functions import geo, times
from cabpulse.functions.columns import is_truthy
from cabpulse.functions.durations import duration_text, parse_duration
from cabpulse.functions.json_text import parse_json_strict, parse_number
from cabpulse.slots import slot_endpoint, slot_label, parse_slot_label, slot_range, utc
from tests.support import at, frame, collect_sorted_rows, slot


def evaluate_expression(spark, expression, data_type, values):
    df = frame(spark, f"position int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("position", expression(col("value")))
        )
    ]


DURATIONS = {
    0: "P0DT0H0M0S",
    1: "P0DT0H0M0.000001S",
    10_000_000: "P0DT0H0M10S",
    545_500_000: "P0DT0H9M5.5S",
    90_061_001_000: "P1DT1H1M1.001S",
    -2_000_000: "P-1DT23H59M58S",
    -times.DAY_US: "P-1DT0H0M0S",
    None: None,
}


def test_duration_formatting(spark):
    assert evaluate_expression(spark, duration_text, "bigint", DURATIONS) == list(
        DURATIONS.values()
    )


def test_duration_round_trip(spark):
    rng = random.Random(1)
    values = [
        rng.randrange(-(10**digits), 10**digits)
        for digits in range(1, 19)
        for _ in range(40)
    ]
    assert (
        evaluate_expression(
            spark, lambda value: parse_duration(duration_text(value)), "bigint", values
        )
        == values
    )


def test_parse_duration_returns_null_for_invalid_input(spark):
    texts = [
        "NaT",
        "",
        "PT5S",
        "P0DT0H0M-2S",
        "P0DT0H0M5S ",
        "P0DT0H0M5S\n",
        "P0DT0H0M5.50S",
        f"P{10**20}DT0H0M0S",
    ]
    assert evaluate_expression(spark, parse_duration, "string", texts) == [None] * len(
        texts
    )


def test_timestamp_parsing_is_strict(spark):
    cases = {
        "2024-02-29T22:00:05.5Z": at(5.5),
        "2024-02-29T22:00:05.500000Z": at(5.5),
        "2024-02-29T22:00:05.5000000Z": None,
        "2024-02-29T22:00:05Z": None,
        "2024-02-29T22:00:05.5": None,
        "2024-02-29T22:00:05.5+00:00": None,
        "2024-02-29 22:00:05.5Z": None,
        "2024-02-29T22:00:05.5Z\n": None,
        "2023-02-29T22:00:05.5Z": None,
        "2024-02-29T24:00:00.0Z": None,
        "2024-02-29T23:59:60.0Z": None,
    }
    assert evaluate_expression(spark, times.parse_time_text, "string", cases) == list(
        cases.values()
    )


def test_timestamps_are_formatted_in_utc(spark):
    # The second value does not exist as a local time in the session time zone.
    texts = [
        "1969-12-31T23:59:59.999999Z",
        "2024-03-10T02:30:00.000000Z",
        "2024-03-01T00:00:07.250000Z",
    ]
    assert (
        evaluate_expression(spark, times.time_text, "timestamp", map(utc, texts))
        == texts
    )


def test_time_buckets_use_utc_and_floor_pre_epoch_timestamps(spark):
    timestamps = [utc("1969-12-31T23:59:59.5"), utc("2024-03-01T00:10:00")]
    hours = evaluate_expression(
        spark,
        lambda time: times.floor_time(time, times.HOUR_US),
        "timestamp",
        timestamps,
    )
    assert hours == [utc("1969-12-31T23:00"), utc("2024-03-01T00:00")]
    assert evaluate_expression(spark, times.ceil_time, "timestamp", timestamps) == [
        utc("1970-01-01"),
        timestamps[1],
    ]
    assert evaluate_expression(spark, times.utc_date, "timestamp", timestamps) == [
        date(1969, 12, 31),
        date(2024, 3, 1),
    ]


def test_slot_endpoints_and_labels(spark):
    assert evaluate_expression(spark, slot_endpoint, "timestamp", [slot(1)]) == [
        "taxi-positions/2024-02-29T22:10:00.000Z"
    ]
    assert evaluate_expression(
        spark, times.folder_label, "timestamp", [slot(1), None]
    ) == [slot_label(slot(1)), None]
    assert parse_slot_label(slot_label("2024-02-29T23:10+01:00")) == slot(1)


def test_slot_range_is_inclusive():
    assert slot_range(slot(1), slot(3)) == [slot(1), slot(2), slot(3)]
    assert slot_range(at(300), at(1500)) == [slot(1), slot(2)]
    with pytest.raises(ValueError, match="before the first"):
        slot_range(slot(2), slot(1))


def test_parse_json_strict_requires_a_single_well_formed_value(spark):
    valid = ["[1, 2]", " \n[1,\n2]\n"]
    invalid = [None, "", "null", "{}", "[1, 2", "[1, 2,]", "['1']", "[NaN]"]
    invalid += [f"[1, 2]{trailing}" for trailing in ("]", " x", ",[3]", "]}")]
    invalid += [
        '[1]],"x":[[2]',
        '[1]],"complete":true} junk',
        '[1]]},"frame":{"x":[[2]',
        '[1]]},"x":{"y":[',
    ]
    parsed = evaluate_expression(
        spark,
        lambda text: to_json(parse_json_strict(text, "array<string>")),
        "string",
        valid + invalid,
    )
    assert parsed == ['["1","2"]'] * len(valid) + [None] * len(invalid)


def test_parse_number(spark):
    cases = {
        "-38.5": -38.5,
        "7": 7.0,
        "1.0E-4": 0.0001,
        "NaN": None,
        "Infinity": None,
        "1d": None,
        "": None,
    }
    assert evaluate_expression(spark, parse_number, "string", cases) == list(
        cases.values()
    )


def test_is_truthy(spark):
    falsy = [None, "null", "false", "0", "-0.0", "0e3", '""']
    truthy = ["true", "2", '"0"', '"false"', '" "', "[]"]
    flags = evaluate_expression(
        spark, lambda text: is_truthy(parse_json(text)), "string", falsy + truthy
    )
    assert flags == [False] * len(falsy) + [True] * len(truthy)


def test_location_validation_and_distance(spark):
    points = [
        (0.0, 180.0),
        (90.0, 0.0),
        (0.0, 0.0),
        (90.1, 0.0),
        (None, 1.0),
        (float("nan"), 1.0),
    ]
    valid_df = frame(spark, "lat double, lon double", points).where(
        geo.has_valid_location()
    )
    distances = collect_sorted_rows(
        valid_df.select(geo.distance_km(lit(0.0), lit(0.0), "lat", "lon"))
    )
    assert distances == [(pytest.approx(10007.543),), (pytest.approx(20015.087),)]
