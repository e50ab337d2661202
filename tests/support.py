"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabpulse.operators.skew import CHUNK_ROWS_SETTING
from cabpulse.schemas import PINGS_SCHEMA, TABLE_SCHEMAS
from cabpulse.sources.tables import table_path

START_TIME = datetime(2024, 2, 29, 22, tzinfo=timezone.utc)

# Force large-input query plans on small inputs: keys with only a few rows count as hot, and broadcast joins are off.
SMALL_CHUNK_CONF = {
    CHUNK_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

Result = DataFrame | pa.Table | Iterable[tuple]


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after the start of the sample feeds."""
    return START_TIME + timedelta(seconds=seconds)


def slot(slot_number: int) -> datetime:
    """Return the end timestamp that identifies the given ten-minute slot, numbered from 1."""
    return at(600 * slot_number)


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small JVM-backed DataFrame through Arrow, so that evaluating it starts no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def create_pings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create pings from (arrival second, taxi, device second, status, operator, ...), adding sequence number and slot."""
    pings = [
        (
            seq,
            slot(int(arrival_seconds // 600) + 1),
            at(arrival_seconds),
            taxi,
            at(device_seconds),
            *rest,
        )
        for seq, (arrival_seconds, taxi, device_seconds, *rest) in enumerate(
            rows, start=1
        )
    ]
    return frame(spark, PINGS_SCHEMA, pings)


def page(
    fetch_id: int, slot_number: int, reports: Iterable[tuple], page_no: int = 0
) -> tuple:
    """Build a fetched page row from (taxi, device second, status, operator) reports received at the end of the slot."""

    def format_timestamp(seconds: float) -> str:
        return at(seconds).strftime("%Y-%m-%dT%H:%M:%S.%fZ")

    field_names = ("taxi", "timestampUTC", "status", "operator")
    items = [
        dict(zip(field_names, (taxi, format_timestamp(device_seconds), *rest)))
        for taxi, device_seconds, *rest in reports
    ]
    body = json.dumps(
        {
            "items": [
                {"receivedAt": format_timestamp(600 * slot_number - 1), "items": items}
            ]
        }
    )
    return fetch_id, slot(slot_number), page_no, slot(slot_number), body


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: Result) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamp columns in UTC."""
    if isinstance(result, DataFrame | pa.Table):
        result = zip(*[column.to_pylist() for column in _cast_to_utc(result).columns])
    return sorted(
        map(tuple, result),
        key=lambda row: [(value is not None, _to_sort_key(value)) for value in row],
    )


def assert_same_rows(actual: Result, expected: Result) -> None:
    """Assert that two results are equal as multisets. Also compare column names and types if both have a schema."""
    if isinstance(actual, DataFrame | pa.Table) and isinstance(
        expected, DataFrame | pa.Table
    ):
        actual = _cast_to_utc(actual)
        expected = _cast_to_utc(expected)
        assert actual.schema.names == expected.schema.names
        assert actual.schema.types == expected.schema.types
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or all(
            _is_close(*values) for values in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _cast_to_utc(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    return table.cast(
        pa.schema(
            [
                (f.name, utc_type if pa.types.is_timestamp(f.type) else f.type)
                for f in table.schema
            ]
        )
    )


def _to_sort_key(value: object) -> object:
    return float(f"{value:.7g}") if isinstance(value, float) else value


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
