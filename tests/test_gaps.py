"""Tests for single-pass and slot-by-slot gap crediting against hand-computed examples."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from cabpulse import schemas
from cabpulse.functions.durations import parse_duration
from cabpulse.operators.gaps import CarryMode, credit_gaps, minute_rollup
from cabpulse.operators.replay import SHORT_TAIL_LENGTH, replay_slots
from cabpulse.slots import SLOTS_PER_DAY
from tests.support import (
    assert_same_rows,
    at,
    frame,
    create_pings_df,
    collect_sorted_rows,
    slot,
)


def convert_durations_to_seconds(facts_df):
    duration_columns = schemas.FACT_COLUMNS[-4:]
    return facts_df.withColumns(
        {name: parse_duration(name) / 1e6 for name in duration_columns}
    )


@pytest.fixture
def state(spark):
    return frame(
        spark,
        schemas.STATE_SCHEMA,
        [("A", at(-1), "free", "east"), ("C", at(-600), "off", "west")],
    )


@pytest.fixture
def pings(spark):
    return create_pings_df(
        spark,
        [
            (1, "A", -1, "occupied", "east"),  # duplicates the state row's timestamp
            (5, "A", 3, "free", "east"),
            (5, "B", 4, "free", "west"),  # a new taxi
            (10, "A", 8.5, "occupied", "east"),
            (10, "B", 4, "occupied", "west"),  # a duplicate with a conflicting status
            (60, "A", 59, "occupied", "east"),  # arrives on a minute boundary
            (
                65,
                "A",
                57,
                "free",
                "east",
            ),  # arrives late and changes status on the slot's last ping
            (605, "A", 602, "free", "east"),
            (605, "B", 603, "occupied", "port"),  # switches operator
            (
                610,
                "A",
                3,
                "free",
                "east",
            ),  # duplicates an earlier ping that is not in the state
        ],
    )


FIRST_SLOT_FACTS = [
    ("A", at(0), "free", "east", 2, 4, 5.5, 9.5, 4),
    ("A", at(60), "occupied", "east", 2, -2, 50.5, 48.5, 50.5),
    ("B", at(0), "free", "west", 1, 5, 5, 5, 5),
]
SWITCH_FACT = ("B", at(600), "free", "port", 1, 599, 599, 599, 599)


def test_single_pass_rollup(pings, state):
    expected = [
        *FIRST_SLOT_FACTS,
        SWITCH_FACT,
        ("A", at(600), "free", "east", 1, 545, 545, 545, 545),
    ]
    assert_same_rows(
        convert_durations_to_seconds(minute_rollup(pings.repartition(5), state)),
        expected,
    )


def test_slot_by_slot_replay(pings, state):
    replay = replay_slots(pings, state)
    second_slot_facts = [
        ("A", at(600), "occupied", "east", 1, 545, 545, 545, 545),
        ("A", at(600), "free", "east", 1, -599, -599, -599, -599),
        SWITCH_FACT,
    ]
    expected = [(slot(1), *fact) for fact in FIRST_SLOT_FACTS] + [
        (slot(2), *fact) for fact in second_slot_facts
    ]
    assert_same_rows(convert_durations_to_seconds(replay.facts()), expected)
    assert collect_sorted_rows(replay.final_state()) == [
        ("A", at(3), "free", "east"),
        ("B", at(4), "free", "west"),
        ("B", at(603), "free", "port"),
        ("C", at(-600), "off", "west"),
    ]


def test_reported_carry_mode_preserves_last_status_change(pings, state):
    facts_df = convert_durations_to_seconds(
        replay_slots(pings, state, CarryMode.REPORTED).facts()
    ).drop("slot")
    assert_same_rows(
        facts_df,
        [
            *FIRST_SLOT_FACTS,
            SWITCH_FACT,
            ("A", at(600), "free", "east", 2, -599, 545, -54, 545),
        ],
    )


def test_null_status_propagates_and_null_operator_still_starts_a_gap(spark):
    rows = [
        (1, "A", 1, "free", "op"),
        (2, "A", 2, None, None),
        (4, "A", 4, "off", "op"),
        (8, "A", 8, "free", "op"),
    ]
    credited_df = credit_gaps(create_pings_df(spark, rows)).select(
        "seq", "credited_status"
    )
    assert collect_sorted_rows(credited_df) == [
        (1, "free"),
        (2, "free"),
        (3, None),
        (4, "off"),
    ]
    facts_df = convert_durations_to_seconds(
        minute_rollup(create_pings_df(spark, rows))
    ).select("status", "ping_count", "delta_sum")
    assert collect_sorted_rows(facts_df) == [("free", 1, 5), ("off", 1, 4)]


def test_bucket_width_and_default_gap_are_configurable(spark):
    pings_df = create_pings_df(
        spark, [(second, "A", second, "free", "op") for second in (0, 299, 300)]
    )
    facts_df = minute_rollup(
        pings_df, bucket=timedelta(minutes=5), default_gap=timedelta(seconds=1.5)
    )
    assert collect_sorted_rows(
        convert_durations_to_seconds(facts_df).select("minute_start", "delta_sum")
    ) == [(at(0), 300.5), (at(300), 1)]
    with pytest.raises(ValueError, match="must be positive"):
        minute_rollup(pings_df, bucket=timedelta(0))


def test_gap_sum_can_exceed_int64_microseconds(spark):
    days, count = 19_000, 6_000
    clock_offsets = {"wrong": -days * 86_400, "right": 0}
    rows = [
        (1, "A", step + offset, status, "op")
        for step in range(count)
        for status, offset in clock_offsets.items()
    ]
    facts_df = minute_rollup(
        create_pings_df(spark, rows), default_gap=timedelta(0)
    ).where("status = 'wrong'")
    assert collect_sorted_rows(facts_df.select("delta_sum")) == [
        (f"P{days * count}DT0H0M0S",)
    ]


def load_slots_sequentially(pings, state, carry):
    """Load slots one at a time in plain Python, as a reference implementation.

    Returns (seq, credited status, gap) for each ping left after deduplication, and the final state.
    """
    credited = []
    for current_slot, taxi in sorted({(ping[1], ping[3]) for ping in pings}):
        opening_state = collect_sorted_rows(
            (time, operator, status)
            for taxi_id, time, status, operator in state
            if taxi_id == taxi
        )
        slot_pings = sorted(
            (ping for ping in pings if (ping[1], ping[3]) == (current_slot, taxi)),
            key=lambda p: (p[2], p[0]),
        )
        rows = [(None, *row) for row in opening_state] + [
            (ping[0], ping[4], ping[6], ping[5]) for ping in slot_pings
        ]
        seen_times, previous, closing_row = set(), None, None
        for seq, time, operator, status in rows:
            if time in seen_times:
                continue
            seen_times.add(time)
            previous_time, previous_status = previous or (
                time - timedelta(seconds=5),
                status,
            )
            previous = (time, status)
            if seq is not None:
                credited.append(
                    (
                        seq,
                        previous_status,
                        (time - previous_time) // timedelta(microseconds=1),
                    )
                )
                closing_row = (
                    taxi,
                    time,
                    previous_status if carry is CarryMode.CREDITED else status,
                    operator,
                )
        if closing_row:
            key_matches = [
                closing_row[3] is not None
                and (row[0], row[3]) == (taxi, closing_row[3])
                for row in state
            ]
            state = [
                closing_row if is_match else row
                for row, is_match in zip(state, key_matches)
            ] + ([] if any(key_matches) else [closing_row])
    return credited, state


def assert_replay_matches_sequential_load(
    spark, ping_rows, state_rows, carry=CarryMode.CREDITED
):
    pings_df = create_pings_df(spark, ping_rows)
    expected_credited, expected_state = load_slots_sequentially(
        collect_sorted_rows(pings_df), state_rows, carry
    )
    replay = replay_slots(
        pings_df, frame(spark, schemas.STATE_SCHEMA, state_rows), carry
    )
    assert_same_rows(
        replay.credited().select("seq", "credited_status", "gap_us"), expected_credited
    )
    assert_same_rows(replay.final_state(), expected_state)


@pytest.mark.parametrize("carry", CarryMode)
@pytest.mark.parametrize("taxi_count", [150, 35])
def test_replay_matches_sequential_load_with_frequent_state_collisions(
    spark, carry, taxi_count
):
    rng = random.Random(3)

    def generate_report():
        status = rng.choice(["free", "off", "busy", None])
        operator = rng.choice(["x", "y", "z", None])
        return f"taxi{rng.randrange(taxi_count)}", rng.randrange(10), status, operator

    state_rows = [
        (taxi, at(second), *rest)
        for taxi, second, *rest in (generate_report() for _ in range(500))
    ]
    assert_replay_matches_sequential_load(
        spark,
        [(60 * rng.randrange(80), *generate_report()) for _ in range(4000)],
        state_rows,
        carry,
    )


def test_replay_skips_any_number_of_pings_already_in_state(spark):
    state_seconds = range(-10 * SHORT_TAIL_LENGTH, 0)
    state_rows = [("A", at(second), "off", None) for second in state_seconds]
    rows = [
        (1, "A", 1, "free", "op"),
        (2, "A", 2, "busy", "op"),
        (700, "A", 700, "off", "op"),
    ]
    assert_replay_matches_sequential_load(
        spark,
        rows + [(100, "A", second, "off", "op") for second in state_seconds],
        state_rows,
    )


def test_replay_skips_duplicates_of_all_earlier_closing_pings(spark):
    rows = []
    for slot_index in range(3 * SHORT_TAIL_LENGTH):
        start = 600 * slot_index
        rows += [
            (start, "A", start, f"first{slot_index}", None),
            (start + 1, "A", start + 1, f"last{slot_index}", None),
        ]
        rows += [
            (start + 2, "A", 600 * earlier_index + 1, "resent", None)
            for earlier_index in range(slot_index)
        ]
    assert_replay_matches_sequential_load(spark, rows, [])


def test_replay_carries_state_across_days(spark):
    rng = random.Random(4)
    rows = [
        (
            600 * slot_index + step,
            "A",
            rng.randrange(6),
            rng.choice(["free", "off"]),
            rng.choice(["x", "y"]),
        )
        for slot_index in range(SLOTS_PER_DAY + 10)
        for step in range(rng.randrange(1, 4))
    ]
    assert_replay_matches_sequential_load(spark, rows, [])


def test_opening_state_contains_only_rows_relevant_to_slot_pings(spark):
    state_df = frame(
        spark,
        schemas.STATE_SCHEMA,
        [(taxi, at(-age), "off", None) for taxi in "AB" for age in range(1, 20)],
    )
    rows = [(600 * i, "A", 600 * i, "free", None) for i in range(30)] + [
        (6_001, "A", -7, "off", "op")
    ]
    openings_df = (
        replay_slots(create_pings_df(spark, rows), state_df)
        .openings()
        .select("slot", "taxi", "timestamp_utc")
    )
    latest_state_rows = [
        (slot(i + 1), "A", at(600 * (i - 1) if i else -1)) for i in range(30)
    ]
    assert_same_rows(openings_df, [*latest_state_rows, (slot(11), "A", at(-7))])


def test_replay_scan_count_is_the_same_for_a_week_and_a_day(spark):
    def count_scans(interval_seconds):
        pings_df = create_pings_df(
            spark, [(interval_seconds * i, "A", i, "free", "op") for i in range(7)]
        )
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        assert (
            len(
                collect_sorted_rows(
                    replay_slots(
                        pings_df.mapInArrow(count_rows, pings_df.schema),
                        pings_df.limit(0),
                    ).facts()
                )
            )
            == 7
        )
        return rows_read.value / 7

    assert count_scans(86_400) == count_scans(600)
