"""Shared fixtures: the Spark session, sample data directories and config that triggers skew handling on small data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from cabpulse.session import build_session
from tests.hostile_data import generate_hostile_tables, write_tables
from tests.support import SMALL_CHUNK_CONF, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "cabpulse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A time zone with DST and a half-hour offset exposes any dependency on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def small_pieces(spark):
    with settings(spark, SMALL_CHUNK_CONF):
        yield


@pytest.fixture(scope="session")
def hostile_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("hostile"), generate_hostile_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
