"""Streaming version of the ten-minute load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cabpulse.plans.warehouse import SLOTS_PER_COMMIT, Warehouse
from cabpulse.slots import batch_slots, collect_slots
from cabpulse.streaming.sink import start_stream


def start_dump_loads(
    dumps_df: DataFrame, warehouse_root: str, interval: str | None = None
) -> StreamingQuery:
    """Load raw position dumps into a warehouse as they arrive. Slots must arrive complete and in order.

    The warehouse tracks completed slots, so reprocessing a batch after a restart is idempotent, and the
    stream can take over from the scheduled load or a backfill. Reports are never dropped for lateness. Pages
    that arrive for a completed slot are quarantined and can be applied with ``plans.corrections``.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(batch_df.sparkSession, warehouse_root)
        for slots in batch_slots(collect_slots(batch_df), SLOTS_PER_COMMIT):
            warehouse.set_aside_late_pages(batch_df, slots)
            warehouse.load_dumps(batch_df, slots)

    return start_stream(dumps_df, warehouse_root, load_batch, interval)
