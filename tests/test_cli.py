"""Test the command-line interface and the shared checkpoint directory config."""

from __future__ import annotations

import json
import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from cabpulse import session
from cabpulse.catalog import get_all_queries
from cabpulse.cli import main
from cabpulse.sources.tables import table_path
from tests.support import at, collect_sorted_rows, slot


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_list_describes_every_query(run):
    assert [line.split(": ")[0] for line in run("list").splitlines()] == sorted(
        get_all_queries()
    )


def test_query_writes_parquet_output(spark, run, small_data, tmp_path):
    run("query", small_data, "head_rollup", "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def test_query_accepts_parameters(spark, run, hostile_data, tmp_path):
    run(
        "query",
        hostile_data,
        "taxi_history",
        "--set",
        "taxi=taxi5",
        "--output",
        tmp_path / "history",
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "history")).select("taxi").distinct()
    ) == [("taxi5",)]
    run(
        "query",
        hostile_data,
        "head_rollup",
        "--set",
        "count=3",
        "--output",
        tmp_path / "head",
    )
    assert spark.read.parquet(str(tmp_path / "head")).count() == 3
    with pytest.raises(SystemExit, match="'end', 'start', 'taxi'"):
        run("query", hostile_data, "taxi_time_range", "--set", "begin=2024-02-29")


def test_backfill_rejects_invalid_arguments(run, small_data, tmp_path, capsys):
    dumps_path = table_path(small_data, "position_dumps")
    with pytest.raises(SystemExit, match="at least one slot"):
        run("backfill", dumps_path, tmp_path, "--slots-per-commit", -1)
    with pytest.raises(SystemExit):
        run("backfill", dumps_path, tmp_path, "--first", "2024-02-29T22:05")
    assert "multiple of ten minutes" in capsys.readouterr().err


def get_test_session(master, checkpoint_dir):
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    assert session.new_run_folder(
        get_test_session("yarn", "hdfs:///shared/"), "job"
    ).startswith("hdfs:///shared/cabpulse/job-")
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_SETTING):
        session.get_shared_folder(get_test_session("yarn", None))


def test_local_session_sets_default_checkpoint_dir():
    spark = get_test_session("local[2]", None)
    checkpoint_dir = session.get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
