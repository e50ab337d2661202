"""Generate a small adversarial dataset with a high rate of edge cases.

All data is synthetic, including the malformed JSON and the error pages. Values are drawn from narrow
ranges, so ties, resends, state collisions and exact boundary values are frequent. The data is also skewed:
one taxi, one report, one permit and one sticker each account for a large share of their table.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cabpulse.schemas import TABLE_SCHEMAS, column_types
from cabpulse.sources.tables import table_path
from tests.support import at, slot

HOT_TAXI = "0000000"
UNICODE_TAXI_IDS = ["é", "é", "\U0001f695x", "～"]
SPECIAL_CHAR_TAXI_IDS = ['q"u,o\\te', "two\nlines", "c\r\nr", "#007"]
TAXI_IDS = [
    "",
    " a",
    "a ",
    "A",
    *UNICODE_TAXI_IDS,
    *SPECIAL_CHAR_TAXI_IDS,
    "a",
    *(f"taxi{number}" for number in range(12)),
]
STATUSES = [
    "free",
    "free",
    "free",
    "occupied",
    "occupied",
    "occupied",
    "FREE",
    "free ",
    "",
    None,
]
OPERATORS = ["north", "north", "south", "north ", "d'est, é", "", None]
SLOT_NUMBERS = [1, 2, 3, 5, 6, 7, 13, 14]
DURATIONS = [
    "P0DT0H0M0S",
    "P0DT0H0M5.5S",
    "P0DT0H1M0S",
    "P0DT0H5M0S",
    "P0DT0H5M0.000001S",
    "P-1DT23H59M58S",
]
INVALID_DURATIONS = ["NaT", "nat", "", "5 seconds", None]
MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"error": "busy"}',
    '{"items": 5}',
    "null",
    "[] []",
    '{"items": []} x',
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "NaT",
    "2024-02-29T22:00:00Z",
    "2024-02-30T22:00:00.0Z",
    "2024-02-29T22:00:00.0Z\n",
    1709244000,
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, table_schema in TABLE_SCHEMAS.items():
        arrow_schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in column_types(table_schema).items()
            ]
        )
        rows = [dict(zip(arrow_schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def generate_hostile_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of all tables."""
    rng = random.Random(seed)
    pings = _generate_pings(rng)
    state = [
        (row[3], row[4], rng.choice(STATUSES), rng.choice(OPERATORS))
        for row in rng.sample(pings, 90)
    ]
    state = [row for row in state if row[0] is not None and row[1] is not None]
    return {
        "pings": pings,
        "last_connexions": state
        + state[:8]
        + [(*row[:2], rng.choice(STATUSES), row[3]) for row in state[8:30]],
        "position_dumps": _generate_position_dumps(rng, pings),
        "registry_dumps": _generate_registry_dumps(rng),
        "last_test": _generate_snapshots(rng),
        "table_taxi": _generate_facts(rng),
        **_generate_registry_tables(rng),
    }


def _maybe_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.03 else value


def _generate_pings(rng: random.Random) -> list[tuple]:
    rows = []
    for seq in rng.sample(range(10**12), 1200):
        slot_number = rng.choice(SLOT_NUMBERS)
        arrival_secs = (
            600 * (slot_number - 1)
            + 10 * rng.randrange(60)
            + rng.choice([0, 0, 0, 0, 0.000001, -900])
        )
        device_secs = 30 * (arrival_secs // 30) + rng.choice(
            [0, 0, 0, 0.5, -30, -60, -600, -1200, 60]
        )
        taxi = (
            HOT_TAXI
            if rng.random() < 0.35
            else rng.choice([*TAXI_IDS, "TAXI3", " taxi4", f"{HOT_TAXI} "])
        )
        if rng.random() < 0.08:
            taxi, device_secs = HOT_TAXI, 150
        elif taxi in ("taxi0", "taxi1"):
            device_secs = rng.randrange(8)
        elif rng.random() < 0.01:
            device_secs -= 1_709_300_000
        coords = (
            45 + rng.randrange(4) / 1000 + 0.0005,
            -73 + rng.choice([0, 1, 5]) / 1000 + 0.0005,
        )
        lat, lon = rng.choice(
            [coords] * 12
            + [(0.0, 0.0), (0.0, 1.0), (91.0, 0.0), (None, 1.0), (46.0, -74.0)]
        )
        rows.append(
            (
                seq,
                slot(slot_number),
                *(
                    _maybe_null(rng, value)
                    for value in (at(arrival_secs), taxi, at(device_secs))
                ),
            )
            + (
                rng.choice(STATUSES),
                rng.choice(OPERATORS),
                lat,
                lon,
                rng.choice([0.0] * 6 + [30.0, -1.0, None]),
            )
            + (
                rng.choice([0.0, 90.0, None]),
                rng.choice(["phone", None]),
                rng.choice(["2.1", "2.10", None]),
            )
        )
    return rows


def _generate_timestamp_string(
    rng: random.Random, timestamp: datetime | None
) -> object:
    if timestamp is None or rng.random() < 0.02:
        return rng.choice(INVALID_TIMESTAMPS)
    fraction = f"{timestamp:%f}".rstrip("0").ljust(rng.choice([1, 3, 6]), "0")
    return f"{timestamp:%Y-%m-%dT%H:%M:%S}.{fraction}Z"


def _generate_fetches(rng: random.Random, payloads: list[tuple]) -> list[tuple]:
    """Convert (dump, page number, content) tuples to fetch rows, including malformed and duplicate responses."""
    rows = []
    for dump, page_no, content in payloads:
        body = json.dumps(
            content, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        malformed = rng.choice(
            [*MALFORMED_BODIES, body[:-1], body[: len(body) // 2], body + body[-1]]
        )
        for response in rng.choice(
            [[body]] * 4
            + [[malformed, body], [body, body], [body, malformed], [malformed]]
        ):
            rows.append((len(rows), dump, page_no, at(len(rows)), response))
    return rng.sample(rows, len(rows))


def _generate_position_dumps(rng: random.Random, pings: list[tuple]) -> list[tuple]:
    pages: dict[tuple, dict] = {}
    for (
        _,
        slot_label,
        arrival,
        taxi,
        device_time,
        status,
        operator,
        lat,
        lon,
        speed,
        azimuth,
        device,
        version,
    ) in pings:
        report = {
            "taxi": taxi,
            "timestampUTC": _generate_timestamp_string(rng, device_time),
            "status": status,
            "operator": operator,
        }
        report |= {
            "lat": lat,
            "lon": str(lon),
            "speed": speed,
            "azimuth": rng.choice([azimuth, "north", True, [1]]),
        }
        report |= {
            "device": device,
            "version": version,
            "Taxi": "other",
            "extra": {"items": [1]},
        }
        fields = {
            name: value
            for name, value in rng.sample(list(report.items()), len(report))
            if rng.random() > 0.01
        }
        pages.setdefault((slot_label, 3 * rng.randrange(12)), {}).setdefault(
            arrival, []
        ).append(fields)

    payloads = []
    for (slot_label, page_no), by_arrival in pages.items():
        envelopes = [
            {"receivedAt": _generate_timestamp_string(rng, arrival), "items": items}
            for arrival, items in by_arrival.items()
        ]
        empty_envelope = rng.choice(
            [{}, {"items": None}, {"receivedAt": "soon", "items": []}]
        )
        envelopes.insert(rng.randrange(2), empty_envelope)
        payloads.append(
            (slot_label, page_no, {"items": rng.choice([envelopes] * 9 + [[]])})
        )
    return _generate_fetches(rng, payloads)


def _generate_registry_tables(rng: random.Random) -> dict[str, list[tuple]]:
    taxi_ids = [HOT_TAXI, *TAXI_IDS, "silent1", "silent2", "silent3"]
    vehicle_ids = [*range(40), None]
    permit_ids = [*range(25), *[1] * 10, None]
    taxis = [
        (rng.choice(taxi_ids), rng.choice(vehicle_ids), rng.choice(permit_ids))
        for _ in range(45)
    ]
    vehicles = [(rng.randrange(40), rng.choice([True, False, None])) for _ in range(60)]
    ads = [
        (
            rng.randrange(25),
            rng.choice(["V1", "V2", "V3", "v1", "", "pending", "pending", None]),
        )
        for _ in range(35)
    ]
    return {
        "taxis": [*taxis, *taxis[:3], (HOT_TAXI, 1, 1)],
        "vehicles": [*vehicles, (1, True)],
        "ads": [*ads, (1, "V1")],
    }


def _generate_registry_dumps(rng: random.Random) -> list[tuple]:
    flags = [True, False, None, 0, 0.0, 2, "", "0", "false", "ramp"]
    registry_tables = _generate_registry_tables(rng)
    records_by_endpoint = {
        "taxis": [
            dict(zip(("id", "vehicle_id", "ads_id"), row))
            for row in registry_tables["taxis"]
        ]
        + [{"id": "bare"}],
        "vehicles": [
            {"id": row[0], "special_need_vehicle": rng.choice(flags)}
            for row in registry_tables["vehicles"]
        ],
        "ads": [
            dict(zip(("id", "vdm_vignette"), row)) for row in registry_tables["ads"]
        ],
        "depots": [{"id": 1}],
    }
    payloads = []
    for endpoint, records in records_by_endpoint.items():
        records += [{"id": None}, {"remark": "no id"}] + (
            [] if endpoint == "taxis" else [{"id": 99}]
        )
        payloads += [(endpoint, page_no, records[page_no::20]) for page_no in range(20)]
    return _generate_fetches(rng, payloads)


def _generate_snapshots(rng: random.Random) -> list[tuple]:
    def generate_column(values: list) -> dict:
        return {
            str(row_index): _maybe_null(rng, rng.choice(values))
            for row_index in rng.sample(range(8), 7)
        }

    timestamps = [
        _generate_timestamp_string(rng, at(30 * step)) for step in range(0, 300, 7)
    ] + ["NaT"]
    columns = {
        "status": STATUSES,
        "taxi": [*TAXI_IDS, "gone"],
        "timestampUTC": timestamps,
    }
    snapshots = [
        {name: generate_column(values) for name, values in columns.items()}
        for _ in range(9)
    ]
    bodies = [json.dumps(snapshot) for snapshot in snapshots]
    bodies += [
        bodies[0],
        bodies[0][:-1],
        bodies[0] + "}",
        None,
        "",
        "{}",
        "[]",
        '{"taxi": {"0": "a"}, "status": null}',
    ]
    return list(enumerate(bodies))


def _generate_facts(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(500):
        minute = at(0) - timedelta(
            days=rng.randrange(3), minutes=rng.choice([1, 2, 61, 1320, 1321])
        )
        group_key = (
            rng.choice([HOT_TAXI] * 4 + TAXI_IDS[:6]),
            minute,
            rng.choice(STATUSES[:-1]),
            rng.choice(OPERATORS[:-1]),
        )
        rows.append(
            (
                *group_key,
                rng.randrange(1, 9),
                *rng.choices(DURATIONS * 4 + INVALID_DURATIONS, k=4),
            )
        )
    return rows + rows[:60] + rows[:1] * 150
