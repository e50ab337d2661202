"""Upsert with the semantics of SQL's ``INSERT ... ON CONFLICT DO UPDATE``."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct, when

from cabpulse.operators.skew import salted_join


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df`` as if the updates were applied sequentially, sorted by ``order_by``.

    An update with a new key inserts a row. Otherwise it overwrites ``update_cols``, even with nulls, on every
    row with that key, without checking which side is newer. A key containing a null never conflicts,
    so such updates are always inserted. Unmatched target rows are preserved, including duplicates.

    Only the first and last update per key affect the result, so the updates are reduced to those
    two before the shuffle.
    """
    _validate_update_columns(target_df, keys, update_cols)
    keys_not_null = reduce(operator.and_, [col(key).isNotNull() for key in keys])
    insert_only_cols = [
        name
        for name in target_df.columns
        if name not in keys and name not in update_cols
    ]

    sort_key = struct(*order_by)
    changes_df = (
        updates_df.where(keys_not_null)
        .groupBy(*keys)
        .agg(
            min_by(struct(*insert_only_cols), sort_key).alias("_first"),
            max_by(struct(*update_cols), sort_key).alias("_last"),
        )
    )
    existing_df = target_df.where(keys_not_null).select(
        *keys, struct(*insert_only_cols, *update_cols).alias("_stored")
    )
    merged_df = salted_join(existing_df, changes_df, keys, "full").select(
        *keys,
        *[
            _pick_struct_field(name, preferred="_stored", otherwise="_first")
            for name in insert_only_cols
        ],
        *[
            _pick_struct_field(name, preferred="_last", otherwise="_stored")
            for name in update_cols
        ],
    )
    null_key_df = target_df.where(~keys_not_null).unionByName(
        updates_df.where(~keys_not_null).select(target_df.columns)
    )
    return null_key_df.unionByName(merged_df)


def _pick_struct_field(name: str, preferred: str, otherwise: str) -> Column:
    """Return a field from the first non-null of two structs, even if the field itself is null."""
    return (
        when(col(preferred).isNotNull(), col(preferred)[name])
        .otherwise(col(otherwise)[name])
        .alias(name)
    )


def _validate_update_columns(
    target_df: DataFrame, keys: Sequence[str], update_cols: Sequence[str]
) -> None:
    if not keys:
        raise ValueError("An upsert needs at least one key column.")
    if missing_cols := {*keys, *update_cols} - set(target_df.columns):
        raise ValueError(f"The target has no columns {sorted(missing_cols)}.")
    if updated_keys := set(keys) & set(update_cols):
        raise ValueError(f"Key columns cannot be updated: {sorted(updated_keys)}.")
