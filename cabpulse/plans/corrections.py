"""Warehouse restatement after pages of already loaded slots are refetched."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from cabpulse.plans.warehouse import BASE_STATES, FACTS, Warehouse
from cabpulse.schemas import FACT_COLUMNS, FACT_KEY
from cabpulse.session import checkpoint
from cabpulse.slots import slot_label, collect_slots
from cabpulse.sources.service import MissingDumpError

FACT_CHANGES_TABLE = "fact-changes"


def restate_warehouse(warehouse: Warehouse, dumps_df: DataFrame) -> list[datetime]:
    """Recompute facts, quarantine and state from the current pages, and return the reprocessed slots.

    Changes propagate through the state, so every loaded slot is reprocessed from the first one whose pages changed
    since its load. ``dumps_df`` must contain each of those slots in full. An unchanged refetched page has no effect,
    and a malformed one retracts its reports. Any state pruning or restore after that first slot is reverted.
    Everything is published in a single commit, together with the fact change log.
    """
    loaded_slots = warehouse.slots_with_history()
    dump_slots = set(collect_slots(dumps_df))
    changed_slots = collect_slots(
        warehouse.changed_pages(dumps_df, sorted(dump_slots.intersection(loaded_slots)))
    )
    if not changed_slots:
        return []
    slots = [slot for slot in loaded_slots if slot >= changed_slots[0]]
    if missing_slots := sorted(set(slots) - dump_slots):
        raise MissingDumpError(
            f"Slot {missing_slots[0]} follows the changed slot {changed_slots[0]}, but has no dump."
        )

    stale_labels = [
        label
        for label in warehouse.store.parts(BASE_STATES)[1:]
        if label > slot_label(slots[0])
    ]
    with warehouse.store.commit() as commit:
        commit.drop_parts(BASE_STATES, stale_labels)
        warehouse.write_dumps(
            commit, dumps_df, checkpoint(warehouse.state_before(slots[0])), slots
        )
        changes_df = _diff_facts(
            warehouse.facts(slots), commit.read(FACTS, map(slot_label, slots))
        )
        commit.append(
            FACT_CHANGES_TABLE,
            changes_df.withColumn("correction", lit(warehouse.store.version + 1)),
        )
    return slots


def fact_changes(warehouse: Warehouse) -> DataFrame:
    """Return the log of ``added``, ``removed`` and ``changed`` facts, versioned by increasing ``correction`` number."""
    empty_facts_df = warehouse.facts([])
    empty_changes_df = _diff_facts(empty_facts_df, empty_facts_df).withColumn(
        "correction", lit(0)
    )
    return warehouse.store.read(FACT_CHANGES_TABLE, schema=empty_changes_df.schema)


def _diff_facts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    keys = ["slot", *FACT_KEY]
    values = struct(*FACT_COLUMNS[len(FACT_KEY) :])
    joined_df = old_df.select(*keys, values.alias("old")).join(
        new_df.select(*keys, values.alias("new")), keys, "full"
    )
    old, new = col("old"), col("new")
    return joined_df.where(~old.eqNullSafe(new)).select(
        *keys,
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change_type"),
        *[
            col(side)[name].alias(f"{side}_{name}")
            for side in ("old", "new")
            for name in ("ping_count", "delta_sum")
        ],
    )
