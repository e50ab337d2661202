"""Full refresh of the dimension tables from raw registry dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, when

from cabpulse.session import cached
from cabpulse.sources.registry import (
    ENDPOINTS,
    VALUE_COLUMNS,
    Registers,
    validate_registry,
)
from cabpulse.sources.store import Store

REGISTRY_QUARANTINE_TABLE = "registry-quarantine"


def refresh_registers(dumps_df: DataFrame, store: Store) -> Registers:
    """Atomically overwrite the ``taxis``, ``vehicles`` and ``ads`` tables in ``store`` and return them.

    Unparseable pages and records without an id are quarantined. Duplicate records are preserved.
    """
    with cached(validate_registry(dumps_df)) as validated_df, store.commit() as commit:
        for name, df in zip(ENDPOINTS, Registers.from_records(validated_df)):
            commit.replace(name, df)
        invalid_df = validated_df.where(col("reason").isNotNull())
        commit.replace(
            REGISTRY_QUARANTINE_TABLE,
            invalid_df.select("dimension", "page_no", "record_pos", "reason", "raw"),
        )
    return Registers(*map(store.read, ENDPOINTS))


def find_pending_changes(dumps_df: DataFrame, existing: Registers) -> DataFrame:
    """Return the ids that would be ``added``, ``removed`` or ``changed`` by a refresh.

    Each id is compared by its set of distinct records, so duplicates are ignored. A null flag in the
    existing tables is treated as false, as it is in a dump.
    """
    compare_cols = ["dimension", "id", *VALUE_COLUMNS]
    new_df = (
        validate_registry(dumps_df)
        .where(col("reason").isNull())
        .select(*compare_cols, lit(True).alias("is_new"))
    )
    old_df = (
        existing._replace(vehicles=existing.vehicles.fillna(False))
        .stacked()
        .withColumn("is_new", lit(False))
    )

    source_flags = [
        bool_or("is_new").alias("in_new"),
        bool_or(~col("is_new")).alias("in_old"),
    ]
    records_df = new_df.unionByName(old_df).groupBy(compare_cols).agg(*source_flags)
    change_type = (
        when(~bool_or("in_old"), "added")
        .when(~bool_or("in_new"), "removed")
        .when(bool_or(col("in_new") != col("in_old")), "changed")
    )
    return (
        records_df.groupBy("dimension", "id")
        .agg(change_type.alias("change_type"))
        .dropna(subset=["change_type"])
    )
