"""Tests that store commits are atomic and non-destructive."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from cabpulse.sources.store import Store
from tests.support import collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def reopen_store(store):
    return Store(store.spark, store.folder.root)


def test_interrupted_commit_leaves_tables_unchanged(spark, store):
    store.replace("first", spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.commit() as commit:
        commit.replace("first", spark.range(5, 6))
        commit.replace("second", spark.range(2))
        commit.notes["step"] = 1
        raise KeyboardInterrupt
    for reader in (store, reopen_store(store)):
        assert collect_sorted_rows(reader.read("first")) == [(0,)]
        assert not reader.has("second")
        assert reader.notes == {}
    assert len(store.superseded()) == 2


def test_replacing_table_from_itself_keeps_old_version_readable(spark, store):
    old_df = store.replace("numbers", spark.range(2))
    new_df = store.replace("numbers", old_df.select((col("id") + 10).alias("id")))
    assert (collect_sorted_rows(old_df), collect_sorted_rows(new_df)) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )


def test_replace_parts_overwrites_or_empties_only_listed_partitions(spark, store):
    partition_key = col("id").cast("string")
    with store.commit() as commit:
        commit.replace_parts("numbers", spark.range(3), partition_key, ["0", "1", "2"])
    with store.commit() as commit:
        commit.replace_parts(
            "numbers",
            spark.range(1, 2).union(spark.range(1, 2)),
            partition_key,
            ["0", "1"],
        )
    assert collect_sorted_rows(reopen_store(store).read("numbers")) == [
        (1,),
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(store.read("numbers", ["0", "2", "unknown"])) == [(2,)]
    assert store.parts("numbers") == ["0", "1", "2"]


def test_second_concurrent_writer_fails(spark, store):
    second_writer = reopen_store(store)
    store.replace("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace("numbers", spark.range(2))
    assert reopen_store(store).read("numbers").count() == 1


def test_latest_commit_is_found_regardless_of_commit_count(store):
    for version in range(1, 12):
        with store.commit() as commit:
            commit.notes["number"] = version
        assert reopen_store(store).notes == {"number": version}


def test_stale_reader_does_not_report_newer_data_as_superseded(spark, store):
    store.replace("numbers", spark.range(1))
    stale_reader = reopen_store(store)
    latest_files = store.replace("numbers", spark.range(2)).inputFiles()
    old_commit, old_folder = stale_reader.superseded()
    assert old_commit.endswith("0000000001.json")
    assert not any(old_folder in file for file in latest_files)


def test_adopt_rejects_missing_path(store, tmp_path):
    with pytest.raises(FileNotFoundError), store.commit() as commit:
        commit.adopt("numbers", str(tmp_path / "missing"), "id bigint")


def test_append_rejects_schema_mismatch(spark, store):
    store.replace("numbers", spark.range(1))
    with pytest.raises(ValueError, match="has the columns"), store.commit() as commit:
        commit.append("numbers", spark.range(1).toDF("other"))


def test_reading_unknown_table_raises_unless_schema_is_given(store):
    assert store.read("missing", schema="id bigint").isEmpty()
    with pytest.raises(KeyError):
        store.read("missing")
