"""Tests for the physical plan properties that queries need to scale to large inputs."""

from __future__ import annotations

import re

import pytest

from cabpulse.catalog import get_all_queries
from cabpulse.operators.skew import CHUNK_ROWS_SETTING
from tests.support import get_physical_plan, settings

QUERIES = get_all_queries()


@pytest.fixture
def plan_of(spark, small_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, small_data))


@pytest.mark.parametrize(
    "name",
    [
        "minute_rollup",
        "connection_sessions",
        "latest_per_taxi",
        "occupied_trips",
        "ping_order_ranks",
        "status_spells",
        "taxi_daily_occupancy",
    ],
)
def test_unskewed_keys_use_one_shuffle_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("minute_rollup", 5),
        ("connection_sessions", 5),
        ("status_spells", 5),
        ("ping_order_ranks", 4),
    ],
)
def test_hot_key_splitting_limits_shuffles_and_file_scans(
    spark, plan_of, name, most_shuffles
):
    with settings(spark, {CHUNK_ROWS_SETTING: "20"}):
        plan = plan_of(name)
    assert "_piece" in plan
    assert plan.count("FileScan") - plan.count("last_connexions") == 1
    assert plan.count("Exchange hashpartitioning") <= most_shuffles


def test_raw_pages_are_parsed_without_shuffle_when_every_core_has_an_input_split(
    spark, plan_of
):
    assert "Exchange hashpartitioning" not in plan_of("flatten_positions")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        assert not re.search(r"\bExchange", plan_of("flatten_positions"))


def test_rollup_prunes_unused_columns(plan_of):
    assert not re.search(
        r"\b(lat|device|slot)\b",
        "".join(re.findall(r"ReadSchema: .*", plan_of("minute_rollup"))),
    )


@pytest.mark.parametrize("name", ["taxi_history", "taxi_time_range"])
def test_taxi_filter_is_pushed_down(plan_of, name):
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(taxi,0000000\)", plan_of(name))


def test_page_json_is_parsed_in_a_single_plan_node(plan_of):
    assert (
        sum("from_json" in line for line in plan_of("flatten_positions").splitlines())
        == 1
    )


def test_registry_tables_are_broadcast_only_below_threshold(spark, plan_of):
    assert "Exchange hashpartitioning" not in plan_of("enrich_pings")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert "Broadcast" not in plan_of("enrich_pings")
