"""Tests that loads write all expected output and can be interrupted and retried at any point."""

from __future__ import annotations

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from cabpulse import schemas
from cabpulse.operators.gaps import minute_rollup
from cabpulse.plans import duckdb_sql
from cabpulse.plans.registers import REGISTRY_QUARANTINE_TABLE, refresh_registers
from cabpulse.plans.state import SNAPSHOTS
from cabpulse.sources.positions import validate_dumps, flatten_positions
from cabpulse.sources.registry import ENDPOINTS
from cabpulse.sources.store import Commit, Store
from cabpulse.sources.tables import read_table, table_path
from tests.support import assert_same_rows, frame, collect_sorted_rows, run_duckdb, slot


@contextmanager
def stopped_before_writing(table: str, on_attempt: int = 1):
    """Inject a ``KeyboardInterrupt`` just before ``table`` is replaced and assert that the block raises it."""
    original_replace = Commit.replace
    attempt_counter = count(1)

    def replace_or_interrupt(commit, name, rows):
        if name == table and next(attempt_counter) == on_attempt:
            raise KeyboardInterrupt
        original_replace(commit, name, rows)

    with patch.object(Commit, "replace", replace_or_interrupt), pytest.raises(
        KeyboardInterrupt
    ):
        yield


@pytest.fixture
def dumps(hostile_data):
    return table_path(hostile_data, "position_dumps")


def test_registry_tables_are_replaced_atomically(spark, hostile_data, tmp_path):
    registry_dumps_df = read_table(spark, hostile_data, "registry_dumps")
    store = Store(spark, str(tmp_path))
    for name in ENDPOINTS:
        store.replace(name, read_table(spark, hostile_data, name))
    with stopped_before_writing("ads"):
        refresh_registers(registry_dumps_df, store)
    assert_same_rows(
        Store(spark, str(tmp_path)).read("taxis"),
        read_table(spark, hostile_data, "taxis"),
    )

    refreshed = refresh_registers(registry_dumps_df, store)
    assert_same_rows(
        refreshed.stacked(), run_duckdb(duckdb_sql.REFRESH_DIMENSIONS, hostile_data)
    )
    assert collect_sorted_rows(
        store.read(REGISTRY_QUARANTINE_TABLE).select("reason").distinct()
    ) == [("missing_id",), ("unreadable_page",)]


def test_pages_with_unmatched_closing_brackets_are_rejected(spark):
    # Synthetic malformed pages.
    bodies = [
        '{"items":[]}],"x":[1',
        '{"items":[]}],"complete":true} junk',
        '{"items":[]}],"x":[{"items":[]}',
    ]
    pages_df = frame(
        spark,
        schemas.POSITION_DUMPS_SCHEMA,
        [(n, slot(1), n, None, body) for n, body in enumerate(bodies)],
    )
    assert (
        collect_sorted_rows(validate_dumps(pages_df).select("reason"))
        == [("unreadable_page",)] * 3
    )
