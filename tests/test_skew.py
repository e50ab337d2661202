"""Tests that hot keys are detected and split evenly without changing results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, last, lead, spark_partition_id, when

from cabpulse.analytics import duckdb_sql, queries
from cabpulse.operators import timeline
from cabpulse.operators.skew import (
    TASK_ROWS_SETTING,
    find_hot_keys,
    aggregate_per_key,
    salted_join,
)
from cabpulse.operators.timeline import Timeline
from tests.support import (
    assert_same_rows,
    frame,
    collect_sorted_rows,
    run_duckdb,
    settings,
)


@pytest.fixture
def lopsided(spark):
    """Return 600,000 skewed rows, a third of which share the same key and timestamp."""
    is_hot = col("id") % 3 == 0
    key = when(is_hot, 0).otherwise(col("id") % 1000 + 1)
    time = when(is_hot, 0).otherwise(col("id"))
    return spark.range(600_000).select(key.alias("key"), time.alias("time"), "id")


@pytest.fixture
def events(spark):
    rng = random.Random(2)
    keys = ["hot"] * 8 + [None] * 4 + [f"key{i}" for i in range(12)]
    rows = [
        (rng.choice(keys), rng.choice([None, *range(20)]), seq, rng.randrange(5))
        for seq in range(400)
    ]
    return frame(spark, "key string, time int, seq int, value int", rows)


def test_only_high_frequency_keys_are_hot(lopsided):
    hot_keys = find_hot_keys(lopsided, ["key"])
    assert_same_rows(lopsided.where(hot_keys.is_hot).select("key").distinct(), [(0,)])
    assert not find_hot_keys(lopsided.where("key > 0"), ["key"])


def test_hot_key_is_split_evenly_despite_tied_timestamps(lopsided):
    annotated = Timeline.of(lopsided, ["key"], ["time", "id"]).annotate(
        position=timeline.row_position()
    )
    chunk_sizes = [
        size
        for (size,) in annotated.hot.groupBy("_piece").count().select("count").collect()
    ]
    assert sum(chunk_sizes) == 200_000
    assert max(chunk_sizes) < 50_000
    assert annotated.rows().where("key = 0 AND position <> id / 3 + 1").isEmpty()


@pytest.mark.parametrize("row_count", [60_000, 300_000])
def test_rows_per_task_stay_bounded_as_input_grows(spark, row_count):
    df = spark.range(row_count).withColumn("key", col("id") % 5_000)
    with settings(spark, {TASK_ROWS_SETTING: "5000"}):
        distinct_df = aggregate_per_key(
            df, ["key"], lambda subset_df: subset_df.distinct()
        )
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(
                distinct_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == row_count
    assert max(partition_sizes) < 7_500


def test_task_row_limit_does_not_change_dedup_across_batches(
    spark, hostile_data, small_pieces
):
    with settings(
        spark, {TASK_ROWS_SETTING: "100", "spark.sql.shuffle.partitions": "2"}
    ):
        load_stats_df = queries.dedup_across_batches(spark, hostile_data)
        assert_same_rows(
            load_stats_df, run_duckdb(duckdb_sql.DEDUP_ACROSS_BATCHES, hostile_data)
        )


def test_chunked_window_functions_match_native_windows(events, small_pieces):
    event_timeline = Timeline.of(events, ["key"], ["time", "seq"])
    assert event_timeline.hot.select("key").distinct().count() == 2

    # The filter empties entire chunks, so values must propagate across the empty ones.
    row_filter = ~col("time").between(5, 12).eqNullSafe(True)
    is_rare = col("seq") % 50 == 0
    annotated = event_timeline.where(row_filter).annotate(
        before=timeline.previous_row("seq"),
        after=timeline.next_row("seq"),
        last_rare=timeline.previous_row_where(is_rare, "seq"),
        position=timeline.row_position(),
        so_far=timeline.running_sum("value"),
        total=timeline.key_total("value"),
    )
    window = Window.partitionBy("key").orderBy("time", "seq")
    expected = events.where(row_filter).select(
        "seq",
        lag("seq").over(window),
        lead("seq").over(window),
        lag(when(is_rare, col("seq"))).over(window).alias("rare"),
        count("*").over(window),
        F.sum("value").over(window),
        F.sum("value").over(Window.partitionBy("key")),
        "key",
        "time",
    )
    expected = expected.withColumn(
        "rare", last("rare", ignorenulls=True).over(window)
    ).drop("key", "time")
    actual = annotated.rows().select(
        "seq", "before.seq", "after.seq", "last_rare.seq", "position", "so_far", "total"
    )
    assert_same_rows(actual.toDF(*expected.columns), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "full"])
def test_salted_join_matches_unsalted_join(spark, events, small_pieces, how):
    lookup_df = frame(
        spark,
        "key string, name string",
        zip(["hot", "hot", "key1", None, "unused"], "abcde"),
    )
    assert_same_rows(
        salted_join(events, lookup_df, ["key"], how),
        events.join(lookup_df, ["key"], how),
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, small_pieces):
    duplicates_df = spark.range(0, 4000, numPartitions=40).select(
        (col("id") * 0).alias("key")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(duplicates_df, spark.range(5).toDF("key"), ["key"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) <= 2000


def test_salted_join_rejects_right_join(events):
    with pytest.raises(ValueError, match="cannot be salted"):
        salted_join(events, events, ["key"], "right")
