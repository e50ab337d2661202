"""Tests that streams produce the same tables regardless of input batching, failures and restarts."""

from __future__ import annotations

from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from cabpulse import schemas
from cabpulse.slots import in_slots
from cabpulse.sources.feed import publish_to_feed, read_feed
from cabpulse.sources.files import Folder
from cabpulse.sources.store import Store
from cabpulse.sources.tables import read_table, read_tables
from cabpulse.streaming import duckdb_sql, loads, silences, taxis, windows
from tests.support import (
    assert_same_rows,
    at,
    create_pings_df,
    collect_sorted_rows,
    run_duckdb,
    slot,
)

ORIGINAL_PUBLISH_TEXT = Folder.publish_text


def fail_before_commit(folder, name, text):
    raise OSError("stopped before the tables were committed")


def fail_after_commit(folder, name, text):
    ORIGINAL_PUBLISH_TEXT(folder, name, text)
    raise OSError("stopped before Spark noted the batch as done")


DELIVERIES = [
    ([1], None),
    ([2, 3, 5], fail_after_commit),
    ([6], fail_before_commit),
    ([7, 13, 14], None),
]


def run_stream_with_restarts(spark, data_dir, table, start_stream, store_dir, feed_dir):
    source_df = read_table(spark, data_dir, table)

    def process_available():
        start_stream(
            read_feed(spark, feed_dir, schemas.TABLE_SCHEMAS[table]), store_dir
        ).awaitTermination()

    for slot_numbers, fault in DELIVERIES:
        publish_to_feed(
            source_df.where(
                in_slots([slot(number) for number in slot_numbers])
            ).repartition(2),
            feed_dir,
        )
        if fault:
            with patch.object(Folder, "publish_text", fault), pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                process_available()
        process_available()


@pytest.fixture
def run_on_pings(spark, hostile_data, tmp_path):
    def run(start_stream):
        run_stream_with_restarts(
            spark,
            hostile_data,
            "pings",
            start_stream,
            str(tmp_path / "tables"),
            str(tmp_path / "feed"),
        )
        return Store(spark, str(tmp_path / "tables"))

    return run


STREAMS = {
    windows.MINUTE_COUNTS_TABLE: (
        windows.start_minute_counts,
        duckdb_sql.STREAM_MINUTE_COUNTS,
    ),
    windows.OPERATOR_LATENESS_TABLE: (
        windows.start_operator_lateness,
        duckdb_sql.STREAM_OPERATOR_LATENESS,
    ),
    taxis.LATEST_REPORTS_TABLE: (
        taxis.start_latest_reports,
        duckdb_sql.STREAM_LATEST_STATE,
    ),
    taxis.DEDUPLICATED_PINGS_TABLE: (
        taxis.start_first_copies,
        duckdb_sql.STREAM_DEDUP_PINGS,
    ),
    taxis.STATUS_TIME_TABLE: (taxis.start_status_time, duckdb_sql.STREAM_STATUS_TIME),
}


@pytest.mark.parametrize("table", STREAMS)
def test_ping_streams_recover_from_failures(hostile_data, run_on_pings, table):
    start_stream, sql = STREAMS[table]
    assert_same_rows(
        run_on_pings(start_stream).read(table), run_duckdb(sql, hostile_data)
    )


def test_permit_activity_recovers_from_failures(spark, hostile_data, run_on_pings):
    taxis_df, ads_df = read_tables(spark, hostile_data, "taxis", "ads")
    store = run_on_pings(
        partial(windows.start_permit_activity, taxis=taxis_df, ads=ads_df)
    )
    assert_same_rows(
        store.read(windows.PERMIT_ACTIVITY_TABLE),
        run_duckdb(duckdb_sql.STREAM_PERMIT_ACTIVITY, hostile_data),
    )


def test_silence_alerts_recover_from_failures(hostile_data, run_on_pings):
    alerts_df = silences.read_alerts(run_on_pings(silences.start_silence_alerts))
    assert_same_rows(
        alerts_df, run_duckdb(duckdb_sql.STREAM_SILENCE_ALERTS, hostile_data)
    )


def test_running_stream_opens_closes_updates_and_retracts_alert(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    store_dir = str(tmp_path / "tables")
    query = silences.start_silence_alerts(
        read_feed(spark, feed_dir, schemas.PINGS_SCHEMA), store_dir, "100 milliseconds"
    )

    def publish_and_collect_alerts(*pings):
        publish_to_feed(
            create_pings_df(spark, [(second, taxi, second) for taxi, second in pings]),
            feed_dir,
        )
        query.processAllAvailable()
        return collect_sorted_rows(
            silences.read_alerts(Store(spark, store_dir))
            .where("taxi = 'A'")
            .drop("taxi")
        )

    try:
        assert publish_and_collect_alerts(("A", 0), ("B", 300)) == []
        assert publish_and_collect_alerts(("B", 301)) == [(at(0), None)]
        assert publish_and_collect_alerts(("A", 700)) == [(at(0), at(700))]
        assert publish_and_collect_alerts(("A", 200)) == [(at(200), at(700))]
        assert publish_and_collect_alerts(("A", 400)) == []
    finally:
        query.stop()


def test_dedup_drops_late_duplicates_even_with_extreme_clock_skew(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    store_dir = str(tmp_path / "tables")
    week_seconds = 7 * 86_400
    skew_seconds = 1_700_000_000
    for arrival_time, status in ((0, "first"), (week_seconds, "resend")):
        publish_to_feed(
            create_pings_df(
                spark,
                [
                    (arrival_time, "A", device_time, status)
                    for device_time in (0, week_seconds, -skew_seconds)
                ],
            ),
            feed_dir,
        )
        taxis.start_first_copies(
            read_feed(spark, feed_dir, schemas.PINGS_SCHEMA), store_dir
        ).awaitTermination()
    assert (
        collect_sorted_rows(
            Store(spark, store_dir)
            .read(taxis.DEDUPLICATED_PINGS_TABLE)
            .select("status")
        )
        == [("first",)] * 3
    )


@pytest.mark.parametrize(
    "table", [windows.MINUTE_COUNTS_TABLE, windows.OPERATOR_LATENESS_TABLE]
)
def test_window_streams_process_backlog_in_micro_batches_without_spark_state(
    spark, hostile_data, tmp_path, table
):
    feed_dir, store_dir, (start_stream, sql) = (
        str(tmp_path / "feed"),
        str(tmp_path / "tables"),
        STREAMS[table],
    )
    publish_to_feed(read_table(spark, hostile_data, "pings").repartition(3), feed_dir)
    query = start_stream(
        read_feed(spark, feed_dir, schemas.PINGS_SCHEMA, batch_bytes=1), store_dir
    )
    query.awaitTermination()
    assert [progress.stateOperators for progress in query.recentProgress] == [[]] * 3
    assert_same_rows(Store(spark, store_dir).read(table), run_duckdb(sql, hostile_data))


def test_dedup_reads_only_clock_skew_partitions_for_hours_in_batch(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    store_dir = str(tmp_path / "tables")
    skew_seconds = 1_700_000_000
    for arrival_time, device_time in ((0, 0), (7_200, 7_200), (14_400, 7_200)):
        publish_to_feed(
            create_pings_df(spark, [(arrival_time, "A", device_time - skew_seconds)]),
            feed_dir,
        )
        with patch.object(
            Store, "read", autospec=True, side_effect=Store.read
        ) as read_spy:
            taxis.start_first_copies(
                read_feed(spark, feed_dir, schemas.PINGS_SCHEMA), store_dir
            ).awaitTermination()
    partitions_read = [
        call.args[2]
        for call in read_spy.call_args_list
        if call.args[1] == taxis.DEDUPLICATED_PINGS_TABLE
    ]
    assert partitions_read == [["stray-20240301T000000Z"]]
    assert Store(spark, store_dir).read(taxis.DEDUPLICATED_PINGS_TABLE).count() == 2
