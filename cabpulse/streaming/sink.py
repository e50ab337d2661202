"""Write micro-batches to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from cabpulse.functions.times import HOUR_US, floor_time, folder_label
from cabpulse.operators.ranking import first_per_group
from cabpulse.sources.store import Commit, Store

_LAST_BATCH_KEY = "last_batch"


def start_stream(
    stream_df: DataFrame,
    root: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch and checkpoints under ``root``.

    With a trigger ``interval`` such as ``"10 minutes"``, the query runs until stopped. Otherwise it processes
    all available data and terminates. Restarting with the same root resumes from the checkpoint.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{root}/_stream"
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def start_table_sink(
    stream_df: DataFrame,
    root: str,
    update_tables: Callable[[DataFrame, Store, Commit], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the store at ``root`` using ``update_tables``.

    The batch ID is committed atomically with the tables. If Spark stops before checkpointing a completed
    batch, it replays that batch on restart; the replay is detected by its ID and not applied again.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, root)
        last_batch_id = store.notes.get(_LAST_BATCH_KEY, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"The tables at {root} are at batch {last_batch_id}, but their stream is only at {batch_id}."
            )
        if batch_id == last_batch_id:
            # Force evaluation: Spark only updates the streaming aggregation state if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit() as commit:
            update_tables(batch_df, store, commit)
            commit.notes[_LAST_BATCH_KEY] = batch_id

    return start_stream(stream_df, root, process_batch, interval, output_mode)


def hour_partition_label(timestamp_col: Column | str) -> Column:
    """Return the hourly partition label for a timestamp."""
    return folder_label(floor_time(timestamp_col, HOUR_US))


def collect_hour_partitions(df: DataFrame, timestamp_col: Column | str) -> list[str]:
    """Collect the sorted hourly partition labels in ``df``: at most 24 per day, regardless of data volume."""
    hours_df = (
        df.select(floor_time(timestamp_col, HOUR_US).alias("hour")).dropna().distinct()
    )
    return sorted(label for (label,) in hours_df.select(folder_label("hour")).collect())


def upsert_rows(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, scanning each once. ``keys`` must be unique within each input."""
    union_df = updates_df.withColumn("_age", lit(0)).unionByName(
        target_df.withColumn("_age", lit(1))
    )
    return first_per_group(union_df, keys, ["_age"]).drop("_age")
